"""The researcher directory and rankings of names with unusual characters."""

from __future__ import annotations

import re
import unicodedata

import pytest

from gatecraft.plans.ranking import ranking, researcher_directory, write_ranking
from gatecraft.operators.attribution import directory
from tests.compare import duck


def expected(sheet: list[tuple], valid: dict[str, int]) -> set[tuple]:
    people: dict[str, dict[str, set]] = {}
    for sample, field in sheet:
        for piece in (field or "").split(";"):
            if name := re.sub(r"\s+", " ", piece.strip()):
                key = unicodedata.normalize("NFD", name.casefold())
                people.setdefault(key, {}).setdefault(name, set()).add(sample)
    out = set()
    for names in people.values():
        samples = set().union(*names.values())
        usual = min(names, key=lambda n: (-len(names[n]), n))
        out.add((usual, tuple(sorted(names)), len(samples), sum(valid.get(s, 0) for s in samples)))
    return out


def rows(df) -> set[tuple]:
    found = [(r.researcher, tuple(r.spellings), r.n_samples, r.n_valid) for r in df.collect()]
    assert len(found) == len(set(found))
    return set(found)


def test_spellings_of_made_up_names(spark):
    composed, decomposed = "Zoë Ost", unicodedata.normalize("NFD", "Zoë Ost")
    sheet = [("s1", f"{composed}; zoe ost"), ("s2", f"ZOË  OST;{decomposed} "), ("s2", decomposed), ("s3", " ; ;"),
             ("s3", None), ("s4", "Groß; GROSS;gross"), ("s5", "\tgross "), ("s6", "Ann\nLee;ann lee")]
    valid = {"s1": 3, "s2": 5, "s4": 7}
    found = rows(directory(spark.createDataFrame(sheet, "sample string, researchers string"),
                           spark.createDataFrame(list(valid.items()), "sample string, n_valid bigint")))
    assert found == expected(sheet, valid)
    assert {(r[2], r[3]) for r in found} == {(2, 8), (1, 3), (2, 7), (1, 0)}


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_directory_of_stored_tables(spark, data_root, scale):
    con = duck(f"{data_root}/{scale}")
    valid = dict(con.execute("""select sample, count(*) from readings where fsc_a between 0 and 150000
                                and ssc_a between 0 and 150000 group by 1""").fetchall())
    sheet = con.execute("select sample, researchers from sample_sheet").fetchall()
    assert rows(researcher_directory(spark, f"{data_root}/{scale}")) == expected(sheet, valid)


def test_ranking_keeps_names_with_line_breaks_and_tabs(spark, tmp_path):
    sheet = spark.createDataFrame([("s", "Ann\nLee; Bo\tKay; ")], "sample string, researchers string")
    readings = spark.createDataFrame([("s", 1, 1)], "sample string, fsc_a bigint, ssc_a bigint")
    found = write_ranking(spark, ranking(sheet, readings), str(tmp_path / "ranking")).collect()
    assert [tuple(r) for r in found] == [("Ann\nLee", 1), ("Bo\tKay;", 1)]
