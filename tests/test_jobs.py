import json
import logging
from datetime import datetime

import pytest

from nearkin import LshSetting, cli
from nearkin.jobs import end_to_end, preparation, search
from nearkin.sources import schemas
from tests.brute_force import assert_rows_equal
from tests.frames import snapshot_mtimes, table

STOP_WORDS = ["the"]
NOVEMBER = (2014, 11)
DECEMBER = (2014, 12)
JANUARY = (2015, 1)

# Post id, title and month of each fetch, oldest first.
FETCHED_POSTS = [
    ("a", "The quick brown fox", NOVEMBER),
    ("b", "quick brown fox", DECEMBER),
    ("c", "lazy dog", DECEMBER),
    ("d", "first draft", JANUARY),
    ("d", "QUICK brown fox", JANUARY),
    ("e", None, JANUARY),
    ("c", "lazy dog", JANUARY),
]


def write_raw_posts(spark, path, fetched_posts):
    rows = [
        (post_id, title, "", "forum", 1, 1, None, datetime(2015, 2, day), *month)
        for day, (post_id, title, month) in enumerate(fetched_posts, start=1)
    ]
    table(spark, rows, schemas.SUBMISSIONS).coalesce(1).write.parquet(str(path))
    return str(path)


@pytest.fixture
def months(spark, tmp_path):
    preparation.file_by_month(
        spark,
        write_raw_posts(spark, tmp_path / "raw", FETCHED_POSTS),
        str(tmp_path / "months"),
    )
    return tmp_path / "months"


@pytest.fixture
def tokenized(spark, tmp_path):
    rows = [
        (3, "c", ["a", "b", "c", None]),
        (2**40, "d", None),
        (1, "a", ["a", "b", "c"]),
        (2, "b", ["a", "b", "é"]),
    ]
    table(spark, rows, schemas.POST_TOKENS).write.parquet(str(tmp_path / "tokens"))
    return str(tmp_path / "tokens")


def test_prepare_month_reads_only_requested_partition(spark, months, tmp_path):
    (months / "post_year=2014/post_month=12/damaged.parquet").write_text(
        "made up for this test: not Parquet"
    )
    output = str(tmp_path / "january")
    posts_df, rows_read = preparation.prepare_month(
        spark, months, *JANUARY, output, STOP_WORDS, start_index=100
    )
    assert rows_read == 4 and min(row.post_index for row in posts_df.collect()) == 100
    assert_rows_equal(
        posts_df.drop("post_index"),
        [("c", ["lazy", "dog"]), ("d", ["quick", "brown", "fox"]), ("e", [])],
    )
    assert_rows_equal(spark.read.parquet(output), posts_df.collect())
    with pytest.raises(FileExistsError):
        preparation.prepare_month(spark, months, *JANUARY, output, STOP_WORDS)


def test_empty_output_path_skips_write(spark, months, tmp_path):
    mtimes = snapshot_mtimes(tmp_path)
    assert (
        preparation.prepare_month(
            spark, months, *DECEMBER, "", STOP_WORDS
        ).posts.count()
        == 2
    )
    assert snapshot_mtimes(tmp_path) == mtimes
    with pytest.raises(FileNotFoundError):
        preparation.prepare_month(
            spark, tmp_path / "misspelt", *DECEMBER, "", STOP_WORDS
        )


def test_prepare_months_skips_complete_partitions_and_rebuilds_incomplete_ones(
    spark, months, tmp_path
):
    output = tmp_path / "prepared"
    preparation.prepare_months(spark, months, output, STOP_WORDS, [NOVEMBER, DECEMBER])
    november_mtimes = snapshot_mtimes(output / "post_year=2014/post_month=11")
    (output / "post_year=2014/post_month=12/_SUCCESS").unlink()
    rows = (
        preparation.prepare_months(spark, months, output, STOP_WORDS)
        .orderBy("post_index")
        .collect()
    )
    assert [(row.post_year, row.post_month) for row in rows] == [
        NOVEMBER,
        *[DECEMBER] * 2,
        *[JANUARY] * 3,
    ]
    assert (
        len({row.post_index for row in rows})
        == spark.read.parquet(str(output)).count()
        == 6
    )
    assert snapshot_mtimes(output / "post_year=2014/post_month=11") == november_mtimes


def test_prepare_months_rejects_backfill_before_completed_month(
    spark, months, tmp_path
):
    preparation.prepare_months(
        spark, months, tmp_path / "prepared", STOP_WORDS, [DECEMBER]
    )
    with pytest.raises(ValueError, match="new table"):
        preparation.prepare_months(spark, months, tmp_path / "prepared", STOP_WORDS)


def test_batch_commands_use_stored_hash_family(spark, tokenized, tmp_path):
    # Constant hash functions put all posts into one bucket, which seeded ones would not.
    family_path = str(tmp_path / "family")
    settings = [LshSetting(50, 50)]
    table(spark, [(n, 0, 1) for n in range(50)], schemas.HASH_FAMILY).write.parquet(
        family_path
    )
    assert search.sweep(spark, tokenized, settings, family_path).first().candidates == 3
    assert (
        search.tune(spark, tokenized, settings, hash_family=family_path)
        .first()
        .candidates
        == 3
    )
    options = [
        "--k",
        "50",
        "--r",
        "50",
        "--threshold",
        "0",
        "--hash-family",
        family_path,
    ]
    cli.main(
        [
            "lsh-pairs",
            "--source",
            tokenized,
            "--output",
            str(tmp_path / "pairs"),
            *options,
        ]
    )
    assert spark.read.parquet(str(tmp_path / "pairs")).count() == 3


def test_pipeline_skips_completed_stages_and_excludes_self_matches(
    spark, months, tmp_path
):
    output = tmp_path / "run"
    expected = [("c", None, None), ("d", "b", 1.0)]
    assert_rows_equal(
        end_to_end.match_months(spark, months, DECEMBER, JANUARY, output, STOP_WORDS),
        expected,
    )
    mtimes = snapshot_mtimes(output)
    assert_rows_equal(
        end_to_end.match_months(spark, months, DECEMBER, JANUARY, output, STOP_WORDS),
        expected,
    )
    assert snapshot_mtimes(output) == mtimes


def test_export_feed_writes_first_posts_in_order(spark, tokenized, tmp_path):
    preparation.export_feed(spark, tokenized, str(tmp_path / "feed"), first=3)
    files = sorted((tmp_path / "feed").glob("part-*"))
    lines = [line for file in files for line in file.read_text("utf-8").splitlines()]
    expected_tokens = {1: ["a", "b", "c"], 2: ["a", "b", "é"], 3: ["a", "b", "c"]}
    assert [json.loads(line) for line in lines] == [
        {"index": index, "text": tokens} for index, tokens in expected_tokens.items()
    ]


def test_export_feed_is_sorted_across_part_files(spark, tmp_path):
    columns = (
        "id * 7919 % 90000 AS post_index",
        "'' AS post_id",
        "array(sha2(string(id), 512)) AS filtered",
    )
    spark.range(90_000).selectExpr(*columns).write.parquet(str(tmp_path / "tokens"))
    preparation.export_feed(
        spark, str(tmp_path / "tokens"), str(tmp_path / "feed"), first=80_000
    )
    files = sorted((tmp_path / "feed").glob("part-*"))
    assert len(files) > 1
    assert [
        json.loads(line)["index"]
        for file in files
        for line in file.read_text().splitlines()
    ] == [*range(80_000)]


@pytest.mark.parametrize(
    "job", [search.lsh_pairs, search.exact_pairs, preparation.export_feed]
)
def test_job_fails_if_output_exists(spark, tokenized, job):
    with pytest.raises(FileExistsError):
        job(spark, tokenized, tokenized)


def test_sweep_logs_elapsed_time(spark, tokenized, caplog):
    with caplog.at_level(logging.INFO, "nearkin"):
        assert search.sweep(spark, tokenized, [LshSetting(50, 50)]).first().passing == 1
    assert "swept 1 settings in" in caplog.text


def test_every_command_prints_help(capsys):
    for command in cli.discover_commands():
        with pytest.raises(SystemExit, match="0"):
            cli.main([command, "--help"])
        assert f"nearkin {command}" in capsys.readouterr().out


def test_cli_options_map_to_job_parameters(spark, tokenized, tmp_path, capsys):
    output = str(tmp_path / "pairs")
    cli.main(
        [
            "cross-pairs",
            "--source",
            tokenized,
            "--archive",
            tokenized,
            "--output",
            output,
            "--threshold",
            "1",
        ]
    )
    assert_rows_equal(
        spark.read.parquet(output).drop("sim"), [(1, 1), (1, 3), (2, 2), (3, 1), (3, 3)]
    )
    with pytest.raises(SystemExit, match="2"):
        cli.main(["sweep", "--source", tokenized, "--settings", "400,7"])
    assert "400,7" in capsys.readouterr().err
