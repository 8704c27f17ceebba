"""Delivered catalog and tile files."""

import json

import pytest

from solarfleet.operators import arrays as arr
from solarfleet.sources.catalogs import read_panel_catalog_json, read_point_tiles
from solarfleet.sources.tables import append_rows, read_appended


def test_panel_catalog_from_a_json_object(spark, tmp_path):
    catalog = {"Mono A": {"efficiency": 0.2, "gamma_pdc": -0.004, "description": "a"},
               " Mono A": {"efficiency": 0.1, "gamma_pdc": -0.002, "description": "b"}}
    path = tmp_path / "panels.json"
    path.write_text(json.dumps(catalog, indent=2))
    df = arr.load_panel_catalog(read_panel_catalog_json(spark, str(path)))
    assert df.count() == 2
    assert {r.panel_type: r.efficiency for r in df.collect()} == {"Mono A": 0.2, " Mono A": 0.1}


def test_missing_or_empty_catalog_fails(spark, tmp_path):
    with pytest.raises(Exception):
        read_panel_catalog_json(spark, str(tmp_path / "absent.json")).collect()
    empty = tmp_path / "empty.json"
    empty.write_text("{}")
    with pytest.raises(arr.CatalogError):
        arr.load_panel_catalog(read_panel_catalog_json(spark, str(empty)))


def test_point_tiles_union_keeps_repeats(spark, tmp_path):
    rows = [(1, 10, 174.0, -41.0, 5.0), (1, 10, 174.0, -41.0, 5.0)]
    for name in ["a", "b"]:
        spark.createDataFrame(rows, "dataset_id long, tile_id long, lon double, lat double, z double") \
            .write.parquet(str(tmp_path / name))
    assert read_point_tiles(spark, [str(tmp_path / "a"), str(tmp_path / "b")]).count() == 4


def test_added_rows_are_read_back(spark, tmp_path):
    path, schema = str(tmp_path / "t"), "k long, v string"
    assert read_appended(spark, path, schema).count() == 0
    for rows in ([(1, "x"), (2, "y")], [(3, "z")]):
        append_rows(spark.createDataFrame(rows, schema), path)
    assert sorted(tuple(r) for r in read_appended(spark, path, schema).collect()) == [(1, "x"), (2, "y"), (3, "z")]
