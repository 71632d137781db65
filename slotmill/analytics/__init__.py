"""Reports over stored events, transaction logs and the operations log."""
