"""Tests for reading CSV files from a folder on disk. The corrupted files are synthetic."""

from __future__ import annotations

import gzip

import pytest

from starloom.plans import load
from starloom.plans.csv_intake import FILE_VERDICTS, SKIPPED_INPUT, scan_folder
from starloom.schema import CSV_LINES, SUCCESSES, TYPED_LOG
from starloom.session import settings
from starloom.sources.deliveries import read_lines, restore_files
from starloom.streaming.loads import ingest_csv
from tests.odd_tables import HEADER
from tests.support import assert_rows, make_df, add_row_numbers

RECORD = '2024-01-05,"Paraná, Entre Ríos",A,"TV 43""",NA,True'
VALUES = ("2024-01-05", "Paraná, Entre Ríos", "A", 'TV 43"', None, 1)
MARK, CLEAN = "\ufeff", f"{HEADER}\n{RECORD}\n"
REJECTED_FILES = {
    "mark only.csv": "bad_header",
    "two marks.csv": "bad_header",
    "two marks.csv.gz": "bad_header",
    "mark only 100%.csv.gz": "bad_header",
    "parts.csv": "bad_date",
    "packed parts.csv": "bad_date",
    "empty.csv": "bad_header",
    "empty.csv.gz": "bad_header",
    "just a mark.csv": "bad_header",
    "_b.csv": "hidden_name",
    ".late/c.csv": "hidden_name",
}


@pytest.fixture
def awkward_inbox(tmp_path) -> str:
    """Create an inbox with one valid single-record delivery plus malformed and hidden files."""
    file_contents = {
        "archivo=good.csv/part-0": MARK + CLEAN.rstrip(),
        "archivo=good.csv/part-1": "",
        "mark only.csv": f"{MARK}\n{CLEAN}",
        "two marks.csv": 2 * MARK + CLEAN,
        "two marks.csv.gz": 2 * MARK + CLEAN,
        "archivo=parts.csv/part-0": CLEAN,
        "archivo=parts.csv/part-1": MARK + RECORD,
        "mark only 100%.csv.gz": f"{MARK}\n{CLEAN}",
        "archivo=packed parts.csv/part-0.gz": f"\n{CLEAN}",
        "archivo=packed parts.csv/part-1.gz": MARK + RECORD,
        "just a mark.csv": MARK,
        **dict.fromkeys(["empty.csv", "empty.csv.gz", "_SUCCESS"], ""),
        **dict.fromkeys(["_b.csv", ".late/c.csv"], CLEAN),
    }
    for name, text in file_contents.items():
        path = tmp_path / "inbox" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(
            gzip.compress(text.encode()) if name.endswith(".gz") else text.encode()
        )
    return str(tmp_path / "inbox")


def test_line_numbers_are_exact_across_splits(spark, tmp_path):
    line_counts = {"a.csv": 3000, "b.csv": 1, "c.csv": 700}
    for name, count in line_counts.items():
        (tmp_path / name).write_text(
            "".join(f"line {n}\n" for n in range(1, count + 1))
        )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1500"}):
        lines_df = read_lines(spark, str(tmp_path))
    assert_rows(
        lines_df,
        [
            (n, name, f"line {n}")
            for name, count in line_counts.items()
            for n in range(1, count + 1)
        ],
    )


def test_large_file_round_trips_through_multiple_part_files(spark, tmp_path):
    lines = add_row_numbers(("big.csv", f"line {n}") for n in range(2000)) + [
        (1, "small.csv", "only")
    ]
    folder = tmp_path / "restored"
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        restore_files(make_df(spark, lines[::-1], CSV_LINES.schema), str(folder))
    assert len(list(folder.glob("archivo=big.csv/part-*"))) > 4
    assert_rows(read_lines(spark, str(folder)), lines)


def test_scan_handles_encodings_line_endings_and_subfolders(store, tmp_path):
    text = f"{HEADER}\n{RECORD}\n"
    files = {
        "plain.csv": text.encode(),
        "no final newline.csv": text.rstrip().encode(),
        "windows+100%.csv": text.replace("\n", "\r\n").encode("utf-8-sig"),
        "packed.csv.gz": gzip.compress(text.encode()),
        "año 2024/plain.csv": text.encode(),
    }
    folder = tmp_path / "in box"
    (folder / "año 2024").mkdir(parents=True)
    for name, content in files.items():
        (folder / name).write_bytes(content)
    assert_rows(scan_folder(store, str(folder)), [(name, *VALUES) for name in files])


def test_skipped_files_and_records_are_reported(store, tmp_path):
    folder = tmp_path / "in"
    folder.mkdir()
    lines = [HEADER, RECORD, '"open', "", f"{RECORD},extra", ",,,,,maybe", "not a date"]
    (folder / "mixed.csv").write_text("\n".join(lines), encoding="utf-8")
    (folder / "latin.csv").write_text(f"{HEADER}\n{RECORD}", encoding="latin-1")
    (folder / "headless.csv").write_text(f"\n{RECORD}\n{RECORD}", encoding="utf-8")
    (folder / "blank.csv").write_text("\n")

    records_df = scan_folder(store, str(folder))

    assert_rows(
        records_df, [("mixed.csv", *VALUES), ("mixed.csv", "not a date", *[None] * 5)]
    )
    assert_rows(
        store.snapshot()[SKIPPED_INPUT].drop("version"),
        [
            ("mixed.csv", 3, "broken_line"),
            ("mixed.csv", 5, "extra_fields"),
            ("mixed.csv", 6, "bad_flag"),
            ("latin.csv", 2, "broken_line"),
            ("headless.csv", 2, "bad_header"),
            ("blank.csv", None, "bad_header"),
        ],
    )


def test_restore_preserves_byte_order_marks(spark, tmp_path):
    lines = add_row_numbers(
        ("a.csv", MARK * (n % 3) + "x" * (n % 2)) for n in range(1, 900)
    )
    split_conf = {"spark.sql.files.maxPartitionBytes": "200"}
    with settings(
        spark, split_conf | {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        restore_files(
            make_df(spark, lines, CSV_LINES.schema), str(tmp_path / "restored")
        )
        assert_rows(read_lines(spark, str(tmp_path / "restored")), lines)


@pytest.mark.parametrize("rules", [load.OVERWRITE, load.ADDITIVE])
def test_every_delivered_file_is_loaded_or_rejected(
    spark, warehouse, awkward_inbox, rules
):
    load.load_csv_folder(spark, awkward_inbox, warehouse.location, rules)
    file_status_df = warehouse.snapshot()[FILE_VERDICTS].select("archivo", "reason")
    assert_rows(file_status_df, [("good.csv", None), *REJECTED_FILES.items()])
    assert_rows(warehouse.snapshot()["consumo"].select(SUCCESSES), [(1,)])


def test_stream_reports_every_delivered_file_once(store, awkward_inbox, tmp_path):
    ingest_csv(awkward_inbox, store).awaitTermination()
    (tmp_path / "inbox" / "_later.csv").write_text(CLEAN)
    ingest_csv(awkward_inbox, store).awaitTermination()
    file_status_df = store.snapshot()[FILE_VERDICTS].select("archivo", "reason")
    assert_rows(
        file_status_df,
        [("good.csv", None), ("_later.csv", "hidden_name"), *REJECTED_FILES.items()],
    )
    assert_rows(store.snapshot()[TYPED_LOG.name].select("archivo"), [("good.csv",)])


def test_scan_skips_and_reports_only_headerless_and_hidden_files(store, awkward_inbox):
    records_df = scan_folder(store, awkward_inbox).select("archivo", "fecha")
    day = VALUES[0]
    multipart_rows = [
        (name, bom + day)
        for name in ("parts.csv", "packed parts.csv")
        for bom in ("", MARK)
    ]
    assert_rows(records_df, [("good.csv", day), *multipart_rows])
    skipped_df = store.snapshot()[SKIPPED_INPUT].select("archivo", "reason")
    assert_rows(
        skipped_df, [item for item in REJECTED_FILES.items() if item[1] != "bad_date"]
    )
