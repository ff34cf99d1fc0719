import csv
import json
import os
import subprocess
import sys
from itertools import product
from pathlib import Path
from types import SimpleNamespace

import pytest

from shelfwise import scratch
from shelfwise.definitions import load_definition
from shelfwise.plans import publishing
from shelfwise.session import run_concurrently
from shelfwise.sources.exports import read_report_csv, write_report_csv
from shelfwise.sources.store import Store
from tests.odd_data import TITLES
from tests.support import assert_matches_sql, create_df, rows


def test_writes_are_visible_only_after_commit(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    store.write(replace={"a": spark.range(1), "b": spark.range(1)})
    assert "a" in store and "a" not in Store(spark, str(tmp_path))
    store.commit(step=1)
    store.write(replace={"a": spark.range(5, 6)}, append={"b": spark.range(5, 6)})
    old_snapshot = Store(spark, str(tmp_path))
    store.commit(other="x")

    new_snapshot = Store(spark, str(tmp_path))
    assert (rows(old_snapshot.read("a")), rows(old_snapshot.read("b"))) == (
        [(0,)],
        [(0,)],
    )
    assert (rows(new_snapshot.read("a")), rows(new_snapshot.read("b"))) == (
        [(5,)],
        [(0,), (5,)],
    )
    assert new_snapshot.progress == {"step": 1, "other": "x"}


def test_second_concurrent_writer_fails_to_commit(spark, tmp_path):
    first = Store(spark, str(tmp_path))
    second = Store(spark, str(tmp_path))
    first.commit(writer="first")
    with pytest.raises(FileExistsError):
        second.commit(writer="second")
    assert Store(spark, str(tmp_path)).progress == {"writer": "first"}


def test_intermediate_results_are_saved_in_session_checkpoint_dir(spark):
    with scratch.short_lived():
        [saved] = run_concurrently(spark, scratch.save, [spark.range(3)])
        assert (
            saved.folder.name.startswith(scratch.checkpoint_dir(spark))
            and saved.folder.exists()
        )
    assert not saved.folder.exists()


def test_keeping_only_result_deletes_intermediate_checkpoints(spark):
    checkpoints = []

    @scratch.keeping_only_result
    def double_ids(df):
        checkpoints.append(scratch.save(df))
        return checkpoints[0].rows.selectExpr("2 * id AS id")

    result_df = double_ids(spark.range(2))
    assert not checkpoints[0].folder.exists() and rows(result_df) == [(0,), (2,)]


def test_cluster_requires_explicit_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    assert (
        scratch.checkpoint_dir(
            SimpleNamespace(conf={"spark.checkpoint.dir": "/x"}, sparkContext=context)
        )
        == "/x"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_csv_export_round_trips_through_spark_and_python_readers(spark, tmp_path):
    chars = 'a ,"\\\t\r\n#\x00\x85\N{ZERO WIDTH NO-BREAK SPACE}'
    texts = [
        None,
        *TITLES,
        *(
            "".join(text)
            for length in (1, 2, 3, 4)
            for text in product(chars, repeat=length)
        ),
    ]
    df = create_df(
        spark,
        "first string, id int, last string",
        [(text, n, text) for n, text in enumerate(texts)],
    )
    write_report_csv(df, str(tmp_path))

    spark_rows = sorted(
        rows(read_report_csv(spark, str(tmp_path), df.schema)), key=lambda row: row[1]
    )
    assert spark_rows == [
        (text or None, n, text or None) for n, text in enumerate(texts)
    ]
    python_rows = {}
    for part in tmp_path.glob("*.csv"):
        with part.open(encoding="utf-8", newline="") as csv_file:
            python_rows |= {
                int(row["id"]): (row["first"], row["last"])
                for row in csv.DictReader(csv_file)
            }
    assert python_rows == {n: (text or "", text or "") for n, text in enumerate(texts)}


def test_export_overwrites_previous_export_but_not_unrelated_files(spark, tmp_path):
    for df in (spark.range(50), spark.range(1)):
        write_report_csv(df, str(tmp_path))
    assert rows(read_report_csv(spark, str(tmp_path), df.schema)) == [(0,)]
    (tmp_path / "notes.txt").write_text("keep me")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            write_report_csv(df, str(path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_database_can_be_republished_and_queried_by_name(spark, folders, tmp_path):
    for dataset in ("sample", "odd"):
        profile_df = publishing.store_catalog(
            spark, folders[dataset], "shop", str(tmp_path)
        )
        assert_matches_sql(
            profile_df, folders[dataset], load_definition("profile_catalog")
        )
        assert_matches_sql(
            spark.table("shop.product_review_stats"),
            folders[dataset],
            load_definition("product_review_stats"),
        )


def test_database_can_be_republished_by_another_application(spark, folders, tmp_path):
    location = str(tmp_path / "shop")
    command = [
        sys.executable,
        "-m",
        "shelfwise",
        "store_catalog",
        folders["odd"],
        "--database=again",
    ]
    env = os.environ | {"PYTHONPATH": str(Path(scratch.__file__).parents[1])}
    subprocess.run(
        [*command, "--location", location, "--show=0"],
        cwd=tmp_path,
        env=env,
        check=True,
        timeout=600,
    )
    profile_df = publishing.store_catalog(spark, folders["odd"], "again", location)
    assert_matches_sql(profile_df, folders["odd"], load_definition("profile_catalog"))
    assert Store(spark, location).version == 2


def test_query_catalog_exposes_views_and_binds_asin_parameter(spark, folders):
    query = "SELECT product_id FROM product JOIN product_review_stats USING (product_id) WHERE asin = :asin"
    assert rows(
        publishing.query_catalog(spark, folders["odd"], query, "0000000078")
    ) == [(78,)]
    assert (
        rows(publishing.query_catalog(spark, folders["odd"], query, "x' OR true --"))
        == []
    )


def test_documents_are_nested_json_lines(spark, folders, tmp_path):
    publishing.export_product_documents(spark, folders["odd"], str(tmp_path))
    parts = Path(tmp_path, "documents").glob("*.json")
    documents = [
        json.loads(line) for part in parts for line in part.read_bytes().splitlines()
    ]
    hot_product = next(
        document for document in documents if document["product_id"] == 78
    )
    assert hot_product["categories"][0].keys() == {"category_id", "category_name"}
    assert (
        len(hot_product["top_reviews"]) == 5
        and hot_product["top_reviews"][0]["helpful"] == 7
    )
    assert any(
        document["top_reviews"] == [] and document["avg_rating"] is None
        for document in documents
    )
