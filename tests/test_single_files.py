from pathlib import Path

import pytest
from scoreloom.session import using_settings
from scoreloom.sources import files
from scoreloom.sources.csv_files import write_single_csv
from scoreloom.sources.prediction_files import PredictionFiles

MANY_PARTS_CONFIG = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.files.maxRecordsPerFile": "7",
}


def write_csv_parts(
    outputs: PredictionFiles, kind: str, header: str, *parts: list[str]
) -> None:
    parts_dir = Path(outputs.path(kind))
    parts_dir.mkdir(parents=True, exist_ok=True)
    for part_index, lines in enumerate(parts):
        (parts_dir / f"part-{part_index}.csv").write_text(
            "\n".join([header, *lines, ""])
        )


def test_export_merges_unordered_parts_into_one_file_and_preserves_fields(
    spark, tmp_path
):
    outputs = PredictionFiles(str(tmp_path), 2, 1.25)
    header = "row_id,user_id,anime_id,score,pred"
    lines = [
        "-9223372036854775808,9223372036854775807,,,7.000000000000001",
        '9,"a,""b""\nc",𠮷,3,1.0',
        "10, 007 ,1e3,10,10.0",
        "100,1,2,3,4.5",
    ]
    write_csv_parts(outputs, "oof", header, lines[:1:-1], [], lines[1::-1])
    export_path = Path(outputs.export(spark, "oof", str(tmp_path / "out")))
    assert (
        export_path.name == "v2_oof_cv1.2500.csv"
        and export_path.read_text() == "\n".join([header, *lines, ""])
    )
    assert [path.name for path in export_path.parent.glob("[!.]*")] == [
        export_path.name
    ]


@pytest.mark.parametrize(
    "can_concatenate", [False, True], ids=["streamed", "by_the_file_system"]
)
@pytest.mark.parametrize("n_rows", [0, 300])
def test_multiple_tasks_write_one_sorted_file(
    spark, tmp_path, monkeypatch, can_concatenate, n_rows
):
    def locate_without_checksums(*args, original=files._locate):
        file_system, location = original(*args)
        return file_system.getRawFileSystem(), location

    if can_concatenate:
        monkeypatch.setattr(files, "_locate", locate_without_checksums)
    with using_settings(spark, MANY_PARTS_CONFIG):
        write_single_csv(
            spark.range(n_rows).selectExpr("-id AS `a,b`").orderBy("a,b"),
            str(tmp_path / "one.csv"),
        )
    assert (tmp_path / "one.csv").read_text().split() == [
        '"a,b"',
        *map(str, range(1 - n_rows, 1)),
    ]
