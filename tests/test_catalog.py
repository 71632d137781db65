"""Tests for loading IDL files from disk and for filtering or extending the catalog."""

import pytest

from slotmill.catalog import registry
from slotmill.catalog.idl import report_file_status
from slotmill.catalog.programs import SYSTEM_OWNER
from slotmill.catalog.registry import Catalog
from slotmill.sources.idl_folder import read_idl_files
from tests.brute_force import event_discriminator
from tests.comparing import rows
from tests.samples import (
    ALPHA,
    BETA,
    address,
    fields,
    frame,
    make_idl,
    make_tick_catalog,
)


@pytest.fixture
def idl_files(spark, tmp_path):
    # The malformed files are synthetic test data.
    contents = {
        "alpha 1.json": make_idl(ALPHA, Old=[]).encode(),
        "alpha 2.json": make_idl(ALPHA, Tick=fields(value="u8"))
        .replace(",", ",\n")
        .encode(),
        "alpha 3.json": make_idl(ALPHA, Cut=[]).encode()[:-5],
        "_beta.json": make_idl(BETA, Tick=None).encode(),
        "draft.json": make_idl("not an address", Tick=None).encode(),
        "empty.json": b"",
        "latin.json": make_idl(BETA, X=None).replace("X", "é").encode("latin-1"),
        "notes.txt": b"hello",
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    (tmp_path / "old").mkdir()
    (tmp_path / "old" / "nested.json").write_text(make_idl(BETA))
    return read_idl_files(spark, str(tmp_path))


def test_reports_status_of_every_top_level_file(idl_files):
    assert dict(rows(report_file_status(idl_files).select("file_name", "status"))) == {
        "alpha 1.json": "replaced",
        "alpha 2.json": "in_force",
        "alpha 3.json": "invalid",
        "_beta.json": "in_force",
        "draft.json": "in_force",
        "empty.json": "invalid",
        "latin.json": "invalid",
        "notes.txt": "ignored",
    }


def test_invalid_files_and_programs_are_logged_and_skipped(spark, idl_files, caplog):
    catalog = Catalog.load(
        idl_files, f" {ALPHA} :first,{ALPHA}: a:b ,{address('gone')}:gone,{BETA}:,:x,y"
    )
    assert {definition.event_name for definition in catalog.valid().definitions} == {
        "a:b_Tick",
        "default_Tick",
    }
    accounts_df = frame(
        spark,
        "program_accounts",
        [(ALPHA, address("loader"), 1, True), (BETA, SYSTEM_OWNER, 1, True)],
    )
    assert catalog.active(accounts_df).program_ids == [ALPHA]
    for expected_text in (
        "alpha 3.json",
        "empty.json",
        "invalid_id",
        "no_account",
        "not_a_program",
    ):
        assert expected_text in caplog.text


def test_missing_folder_returns_empty_catalog(spark, tmp_path):
    assert Catalog.load(read_idl_files(spark, f"{tmp_path}/missing")) == Catalog()


def test_rejects_catalog_too_large_to_broadcast(idl_files, monkeypatch):
    monkeypatch.setattr(registry, "MAX_PROGRAMS", 2)
    with pytest.raises(ValueError, match="at most 2 programs"):
        Catalog.load(idl_files)


def test_register_never_overwrites_existing_definition():
    catalog = make_tick_catalog()
    extended = catalog.register(
        ALPHA, "Mystery", [("value", "u8")], discriminator="00" * 8
    )
    assert (
        extended.definitions[0] == catalog.definitions[0]
        and len(catalog.definitions) == 1
    )
    assert extended.definition(ALPHA, "Mystery").discriminator == "00" * 8
    for name, discriminator in [
        ("Tick", None),
        ("Other", event_discriminator("Tick")),
        ("Other", "xyz"),
    ]:
        with pytest.raises(ValueError):
            catalog.register(ALPHA, name, [], discriminator=discriminator)
    with pytest.raises(KeyError):
        catalog.definition(BETA, "Tick")
