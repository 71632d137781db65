"""Text templates for licence detection: names, SPDX identifiers and the opening text of standard notices."""

from __future__ import annotations

from dataclasses import dataclass, replace

from slotmill.functions.shipping import pickle_module_by_value

pickle_module_by_value(__name__)


@dataclass(frozen=True)
class Template:
    """A text pattern that identifies a licence. Double braces mark key phrases, which must all match in full.

    A ``mention`` template only names a licence. A ``base`` template matches anywhere, even inside a longer notice.
    """

    label: str
    wording: str
    base: bool = False
    mention: bool = False


_LICENSE_NAMES = (
    Template("mit", "{{MIT License}}", base=True),
    Template("apache", "{{Apache License}}", base=True),
    Template("gpl", "{{General Public License}}", base=True),
    Template("lgpl", "{{Lesser General Public License}}"),
    Template("lgpl", "{{Library General Public License}}"),
    Template("agpl", "{{Affero General Public License}}"),
    Template("mpl", "{{Mozilla Public License}}"),
    Template("epl", "{{Eclipse Public License}}"),
    Template("bsl", "{{Boost Software License}}"),
    Template("isc", "{{ISC License}}"),
    Template("bsd-2-clause", "{{BSD 2-Clause}}"),
    Template("bsd-3-clause", "{{BSD 3-Clause}}"),
    Template("cc0", "{{CC0 1.0}}"),
    Template("all-rights-reserved", "{{All rights reserved}}"),
)

_BSD_CONDITIONS = """
    {{Redistribution and use in source and binary forms}}, with or without modification, are permitted provided that
    the following conditions are met: Redistributions of source code must retain the above copyright notice, this list
    of conditions and the following disclaimer. {{Redistributions in binary form}} must reproduce the above copyright
    notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution.
"""

_NOTICES = (
    Template(
        "mit",
        """{{Permission is hereby granted, free of charge}}, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software {{without restriction}}, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software""",
    ),
    Template(
        "apache",
        """Licensed under the {{Apache}} License, {{Version 2.0}} (the "License"); you may not use this file except in
        compliance with the License.""",
    ),
    Template(
        "gpl",
        """is free software: you can redistribute it and/or modify it under the terms of the {{GNU General Public}}
        License as published by the Free Software Foundation""",
    ),
    Template(
        "mpl",
        """This Source Code Form is subject to the terms of the {{Mozilla Public}} License, v. 2.0. If a copy of the
        MPL was not distributed with this file""",
    ),
    Template(
        "isc",
        """{{Permission to use, copy, modify}}, and/or distribute this software for any purpose {{with or without
        fee}} is hereby granted, {{provided that}} the above copyright notice and this permission notice appear in all
        copies.""",
    ),
    Template("bsd-2-clause", _BSD_CONDITIONS),
    Template(
        "bsd-3-clause",
        _BSD_CONDITIONS
        + """Neither the name of the copyright holder nor the names of its contributors may be used to {{endorse or
        promote}} products derived from this software without specific prior written permission.""",
    ),
    *(
        Template(
            label,
            """is free software: you can redistribute it and/or modify it under the terms of the {{GNU %s General
            Public}} License as published by the Free Software Foundation"""
            % variant,
        )
        for label, variant in (
            ("lgpl", "Lesser"),
            ("lgpl", "Library"),
            ("agpl", "Affero"),
        )
    ),
    Template(
        "lgpl",
        """{{This version of the GNU Lesser}} General Public License incorporates the terms and conditions of version 3
        of the GNU General Public License""",
    ),
    Template(
        "gfdl",
        """Permission is granted to copy, distribute and/or modify this document under the terms of the {{GNU Free
        Documentation}} License""",
    ),
    Template(
        "artistic",
        """The intent of this document is to state the conditions under which a Package may be copied, such that the
        Copyright Holder maintains some {{semblance of artistic control}} over the development of the package""",
    ),
    Template(
        "unlicense",
        "This is {{free and unencumbered software}} released into the public domain.",
    ),
)

_SPDX_TAGS = tuple(
    Template(label, "{{SPDX-License-Identifier: " + label + "}}")
    for label in (
        "mit",
        "apache",
        "gpl",
        "lgpl",
        "agpl",
        "mpl",
        "epl",
        "bsl",
        "isc",
        "unlicense",
    )
)

# Creative Commons abbreviations and their full names.
_CC_TERMS = {
    "by": "Attribution",
    "nc": "NonCommercial",
    "nd": "NoDerivatives",
    "sa": "ShareAlike",
}


def _build_cc_templates() -> list[Template]:
    templates = []
    for code in ("by", "by-sa", "by-nd", "by-nc", "by-nc-sa", "by-nc-nd"):
        full_name = "Creative Commons " + "-".join(
            _CC_TERMS[term] for term in code.split("-")
        )
        # Require a version, because "cc by" alone is too common in email to indicate a licence.
        aliases = (
            [f"CC BY {version}" for version in ("2.0", "2.5", "3.0", "4.0")]
            if code == "by"
            else [f"CC {code}"]
        )
        templates += [
            Template(f"cc-{code}", "{{" + name + "}}") for name in (full_name, *aliases)
        ]
    return templates


TEMPLATES = (
    *(
        replace(template, mention=True)
        for template in (*_LICENSE_NAMES, *_build_cc_templates())
    ),
    *_NOTICES,
    *_SPDX_TAGS,
)
