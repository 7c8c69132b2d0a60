"""Importing raw measurement files gives the same rows however the files are split."""

from __future__ import annotations

import pytest

from gatecraft.sources import measurement_files

HEADER = "sample,FSC-A,SSC-A,FSC-H,SSC-H,CD45,SCA1,CD11b,CD3,B220,CD4,Ly6C"


def line(i: int) -> str:
    return f"S-{i % 7},{i},{2 * i},0,0,0.5,{i / 8},-0.25,0,0,0,1.5e-05"


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Made-up files: long and short ones, all line ends, an odd name, an empty file and bad lines."""
    root = tmp_path_factory.mktemp("exports")
    many = [HEADER, *(line(i) if i % 50 else ["", HEADER, "cut,1,2", line(i).replace(",", ",x", 1)][i // 50 % 4]
                      for i in range(1, 700))]
    files = {"a/long.csv": "\n".join(many) + "\n", "a/b/crlf.csv": "\r\n".join(many), "cr.csv": "\r".join(many) + "\r",
             "odd name+é%20.csv": f"{HEADER}\n\n{line(3)}\n", "empty.csv": "", "blank.csv": "\n"}
    for name, content in files.items():
        path = root / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content.encode())
    return root, files


@pytest.mark.parametrize("split_bytes, max_sent_pieces", [(700, 0), (5_000, 500_000), (1 << 27, 500_000)])
def test_pieces_change_nothing(spark, folder, tmp_path, split_bytes, max_sent_pieces):
    root, files = folder
    good, bad = set(), set()
    for name, content in files.items():
        for number, text in enumerate(content.replace("\r\n", "\n").replace("\r", "\n").split("\n"), 1):
            fields = text.split(",")
            if text in ("", HEADER):
                continue
            if len(fields) < 12 or fields[1].startswith("x"):
                bad.add((f"/{name}", number, "short" if len(fields) < 12 else "scatter", text))
            else:
                good.add((f"/{name}", number, fields[0], int(fields[1]), int(fields[2]), float(fields[6]), -0.25, 1.5e-05))
    settings = {"spark.sql.files.maxPartitionBytes": split_bytes, "spark.sql.files.openCostInBytes": 1,
                "spark.sql.files.minPartitionNum": 1}
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        pieces = measurement_files.parse_pieces(spark, str(root)).select("file", "piece_start").distinct().count()
        assert (pieces > 5) == (split_bytes < 1 << 20)
        found = measurement_files.import_measurements(
            spark, str(root), f"{tmp_path}/readings", f"{tmp_path}/quarantine", max_sent_pieces).collect()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    assert len(found) == len(good) and {tuple(r) for r in found} == good
    rejected = spark.read.parquet(f"{tmp_path}/quarantine").collect()
    assert len(rejected) == len(bad) and {tuple(r) for r in rejected} == bad
