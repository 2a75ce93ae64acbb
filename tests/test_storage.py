from pathlib import Path
from types import SimpleNamespace

import pytest

from nearkin import HashFamily, LshSetting
from nearkin.functions import minhash
from nearkin.operators.lsh import MinHasher
from nearkin.scratch import (
    run_concurrently,
    materialize,
    scratch_scope,
    get_checkpoint_dir,
)
from nearkin.sources import search_index
from nearkin.sources.folders import Folder
from nearkin.sources.part_log import PartLog
from nearkin.sources.search_index import SearchIndex
from nearkin.sources.signature_index import SignatureIndex
from nearkin.sources.tables import (
    read_hash_family,
    read_stop_words,
    get_or_create_hash_family,
)
from nearkin.sources.token_store import TokenStore
from tests.brute_force import assert_rows_equal
from tests.frames import get_executed_plan, snapshot_mtimes, table

HASHER = MinHasher.of(LshSetting(12, 3))
VERSION_SCHEMA = "id bigint, tokens array<string>, msg_seq bigint"


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope(spark):
        [scoped_df] = run_concurrently(spark, lambda: materialize(spark.range(3)))
        file = Path(scoped_df.inputFiles()[0].removeprefix("file://"))
        assert file.exists() and file.is_relative_to(
            get_checkpoint_dir(spark).removeprefix("file:")
        )
    assert not file.exists() and unscoped_df.count() == 3


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
    configured_spark = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert get_checkpoint_dir(configured_spark) == "hdfs:///shared"


def test_part_log_skips_committed_parts_and_rewrites_incomplete_parts(spark, tmp_path):
    log = PartLog(Folder(spark, tmp_path), "id bigint")
    assert log.count() == log.read().count() == 0
    log.write(0, spark.range(2))
    log.write(0, spark.range(50))
    log.write(1, spark.range(50))
    (tmp_path / "part=1/_SUCCESS").unlink()
    assert log.read().count() == 2
    log.write(1, spark.range(2, 4))
    assert_rows_equal(log.read(), [(n,) for n in range(4)])
    assert spark.read.parquet(str(tmp_path)).count() == 4


def test_part_log_merge_reduces_directories_read(spark, tmp_path):
    log = PartLog(Folder(spark, tmp_path), "id bigint", fan_in=2)
    for part in range(12):
        log.write(part, spark.range(part, part + 1, 1, 1))
        assert log.count() == part + 1
    log.merge()
    assert {Path(file).parent.name for file in log.read().inputFiles()} == {
        "part=0",
        "1-8",
        "9-10",
        "part=11",
    }
    (tmp_path / "_merged/1-8/_SUCCESS").unlink()
    for before in (1, 4, 5, 8, 12):
        assert_rows_equal(log.read(before), [(n,) for n in range(before)])


def test_hash_family_is_created_once_and_rejects_oversized_requests(spark, tmp_path):
    path = str(tmp_path / "family")
    family = get_or_create_hash_family(spark, path, 20)
    mtimes = snapshot_mtimes(tmp_path)
    assert (
        get_or_create_hash_family(spark, path, 5) == family.first(5)
        and snapshot_mtimes(tmp_path) == mtimes
    )
    with pytest.raises(ValueError, match="only 20"):
        read_hash_family(spark, path, 21)


def test_default_stop_words_match_sample_data(spark, data_root):
    assert set(read_stop_words(spark)) == set(
        read_stop_words(spark, str(data_root / "sf0.001/stop_words.parquet"))
    )


def test_reloading_a_token_store_replaces_its_entries(spark, posts, tmp_path):
    TokenStore.load(posts({1: "old", 2: "old"}), tmp_path).upsert(
        "news", table(spark, [(3, ["x"], 1)], VERSION_SCHEMA)
    )
    TokenStore.load(posts({0: ["new", None, "new"], 2: None}), tmp_path)
    store = TokenStore.open(spark, tmp_path)
    assert_rows_equal(store.current(), [(0, ["new", "new"], None, 0), (2, [], None, 0)])
    assert "LessThan(id,2)" in get_executed_plan(store.fetch_range(0, 2))


def test_pending_reservation_blocks_other_writers(posts, tmp_path):
    store = TokenStore.load(posts({}), tmp_path)
    assert store.reserve("first") == store.reserve("first") == 1
    with pytest.raises(RuntimeError, match="finish adding first"):
        store.reserve("second")


def test_opening_an_index_requires_matching_settings(
    spark, posts, tmp_path, monkeypatch
):
    with pytest.raises(FileNotFoundError):
        SearchIndex.open(spark, tmp_path)
    SearchIndex.build(posts({1: "a"}), tmp_path, HASHER)
    assert (
        SearchIndex.open(spark, tmp_path, HASHER.setting, HashFamily.seeded(100)).hasher
        == HASHER
    )
    with pytest.raises(ValueError, match="was built with"):
        SearchIndex.open(spark, tmp_path, LshSetting(12, 4))
    with pytest.raises(ValueError, match="other hash functions"):
        SearchIndex.open(spark, tmp_path, family=HashFamily.seeded(12, seed=1))
    monkeypatch.setattr(minhash, "_mix", lambda values: values)
    with pytest.raises(ValueError, match="another band mixer"):
        SearchIndex.open(spark, tmp_path)


def test_rebuild_replaces_index_and_preserves_unrelated_files(spark, posts, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    SearchIndex.build(posts({1: "a"}), tmp_path, HASHER)
    SearchIndex.build(posts({2: "b"}), tmp_path, MinHasher.of(LshSetting(4, 2)))
    assert_rows_equal(
        SearchIndex.open(spark, tmp_path).post_bands().select("id", "band"),
        [(2, 0), (2, 1)],
    )
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_compaction_matches_fresh_build_and_recovers_from_failure(
    spark, posts, tmp_path, monkeypatch
):
    path = tmp_path / "grown"
    index = SearchIndex.build(posts({1: "a b", 2: "c d", 3: "c d"}), path, HASHER)
    index.add(
        "news",
        table(spark, [(1, ["e"], 5), (1, ["f"], 6), (2, ["f"], 7)], VERSION_SCHEMA),
    )
    latest_df = table(
        spark, [(1, ["f"], 6), (2, ["f"], 7), (3, ["c", "d"], None)], VERSION_SCHEMA
    )
    expected_bands = (
        SearchIndex.build(latest_df, tmp_path / "fresh", HASHER).post_bands().collect()
    )

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(search_index, "sketch_sets", lambda *_: 1 / 0)
        index.compact()
    assert_rows_equal(SearchIndex.open(spark, path).post_bands(), expected_bands)

    for _ in range(2):
        compacted = SearchIndex.open(spark, path).compact()
        assert_rows_equal(compacted.post_bands(), expected_bands)
        assert_rows_equal(
            compacted.bands.read().select("tokens", "leaders"),
            [(["f"], [1, 2]), (["c", "d"], [3])],
        )
        assert (
            compacted.store.log.read().count() == 3
            and len(list(path.glob("version=*"))) == 1
        )


def test_rebanding_matches_fresh_build(spark, posts, tmp_path):
    posts_df = posts({1: "a b", 2: "a b", 3: "a b c"})
    new_setting = LshSetting(8, 2)
    old_index = SignatureIndex.build(posts_df, tmp_path / "old", HASHER)
    old_index.reband(tmp_path / "new", new_setting)
    new_index = SignatureIndex.open(spark, tmp_path / "new")
    assert new_index.hasher == MinHasher.of(new_setting)
    assert_rows_equal(
        new_index.bands,
        SignatureIndex.build(
            posts_df, tmp_path / "fresh", new_index.hasher
        ).bands.collect(),
    )
    with pytest.raises(ValueError, match="only 12"):
        old_index.reband(tmp_path / "longer", LshSetting(24, 3))


def test_keep_earlier_retains_previous_version_for_existing_readers(posts, tmp_path):
    previous_df = TokenStore.load(posts({1: "old"}), tmp_path).current()
    TokenStore.load(posts({2: "new"}), tmp_path, keep_earlier=True)
    assert previous_df.first().tokens == ["old"]
