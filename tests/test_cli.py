"""Tests for the CLI, covering argument validation and end-to-end pipelines."""

import json
from pathlib import Path

import pytest

from postflow import cli
from postflow.operators import feed, post_archive
from postflow.queries import consuming_sql, live_sql, publishing_sql, reports_sql
from postflow.schemas import INFO_RECORD
from postflow.sources.archive import MessageArchive
from postflow.sources.lines import TextExportDestination
from postflow.sources.topics import TopicStore
from postflow.streaming.subscribers import received_records_table
from tests.support import assert_matches_sql, assert_rows_equal


@pytest.fixture
def postflow(spark, monkeypatch, tmp_path, awkward_data):
    """Return a CLI runner that expands ``~`` to ``tmp_path`` and ``@name`` to an input table path."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def expand_arg(arg: str) -> str:
        return (
            f"{awkward_data}/{arg[1:]}.parquet"
            if arg[0] == "@"
            else arg.replace("~", str(tmp_path))
        )

    return lambda line: cli.main([expand_arg(arg) for arg in line.split()])


@pytest.fixture
def raw_feed(tmp_path):
    # Synthetic feed: two posts, a delete event for one of them, and a truncated line.
    lines = [
        json.dumps(
            {
                "id": 1,
                "text": "live\nstream",
                "user": {"screen_name": "ann"},
                "retweet_count": 2,
            }
        ),
        json.dumps({"id": 2, "text": "upstream"}),
        json.dumps({"delete": {"status": {"id": 2}}}),
        '{"id":3,"text":"stream',
    ]
    (tmp_path / "feed").mkdir()
    (tmp_path / "feed" / "first.jsonl").write_text("\n".join(lines) + "\n")


@pytest.mark.parametrize(
    "line",
    [
        "publish-text --source @statuses --destination ~/out --topic t",
        "publish-records --source @statuses --destination ~/out --content-topic c --info-topic i",
        "export --source @topic_messages --destination ~/out",
        "export --source @topic_messages --destination ~/out --topic t --mode round_robin",
        "replay --source @topic_messages --destination ~/out --name n --start soon --end 2024-03-08",
    ],
)
def test_invalid_arguments_print_usage_before_any_write(
    postflow, monkeypatch, tmp_path, capsys, line
):
    monkeypatch.setattr(cli, "build_session", lambda: pytest.fail("Spark was started"))
    with pytest.raises(SystemExit) as exc_info:
        postflow(line)
    assert exc_info.value.code == 2 and capsys.readouterr().err.startswith("usage:")
    assert not any(tmp_path.iterdir())


def test_export_defaults_to_twenty_second_interval_and_exclusive_mode():
    args = cli.build_parser().parse_args(
        "export --source a --topic t --destination b".split()
    )
    assert (args.interval, args.until_drained, args.mode) == (20, False, "exclusive")


def test_user_errors_are_reported_without_traceback(postflow, capsys):
    options = "--source @statuses --destination ~/topics --topic t --keyword stream --until-drained"
    assert postflow(f"publish-text {options}") == 0
    assert postflow(f"publish-fresh {options}") == 1
    assert "belongs to another job" in capsys.readouterr().err
    assert (
        postflow(
            "publish-text --source @orders --destination ~/other --topic t --keyword k"
        )
        == 1
    )
    assert "lacks needed columns: text" in capsys.readouterr().err
    assert (
        postflow(
            "export --source ~/typo --topic t --destination ~/lines --until-drained"
        )
        == 1
    )
    assert "nothing to drain" in capsys.readouterr().err


def test_raw_feed_to_text_export_pipeline(spark, postflow, tmp_path, raw_feed):
    postflow(
        "publish-text --source ~/feed --raw-feed --destination ~/topics --topic tweets --keyword stream"
        " --until-drained --tasks 1"
    )
    for _ in range(2):
        postflow(
            "backfill --source @statuses --destination ~/topics --topic old --keyword stream --name once"
        )
        postflow(
            "export --source ~/topics --topic tweets --destination ~/lines --mode Shared --until-drained"
        )
    assert_rows_equal(
        TextExportDestination(spark, tmp_path / "lines").read(),
        [("live stream",), ("upstream",)],
    )
    assert (tmp_path / "topics" / "_subscriptions" / "tweets-subscription").is_dir()
    postflow(
        "export-ordered --source ~/topics --topic feed_quarantine --destination ~/lines"
    )
    assert_rows_equal(
        TextExportDestination(spark, tmp_path / "lines").read(),
        [('{"id":3,"text":"stream',)],
    )


def test_raw_feed_to_archive_pipeline(spark, postflow, tmp_path, raw_feed, capsys):
    postflow(
        "publish-records --source ~/feed --raw-feed --destination ~/topics --content-topic tweets_content"
        " --info-topic tweets_info --keyword stream --until-drained"
    )
    postflow(
        "receive --source ~/topics --topic tweets_info --schema info --destination ~/info --until-drained"
    )
    info_df = received_records_table(spark, tmp_path / "info", INFO_RECORD).read()
    assert_rows_equal(
        info_df.select("msg_key", "record.retweetCount"), [("1", 2), ("2", None)]
    )

    postflow(
        "refilter --source ~/topics --content-topic tweets_content --destination ~/live --topic live"
        " --keyword live --until-drained"
    )
    assert_rows_equal(
        TopicStore(spark, tmp_path / "live").read().select("payload"),
        [(b"live stream",)],
    )

    postflow("merge-posts --source ~/topics --archive ~/posts")
    postflow("delete-posts --source ~/feed --archive ~/posts --compact")
    posts_df = post_archive.get_post_table(spark, tmp_path / "posts").read()
    assert_rows_equal(
        posts_df.select("id", "screen_name", "retweet_count"), [(1, "ann", 2)]
    )

    postflow("retract --source ~/feed --destination ~/topics --name deletions")
    postflow("validate --source ~/topics --destination ~/clean --until-drained")
    postflow("archive --source ~/clean --destination ~/archive --until-drained")
    postflow("rewrite-by-day --archive ~/archive")
    postflow("expire --archive ~/archive --subscriptions @subscriptions --hours 1")
    postflow("compact --archive ~/archive")
    retained_df = (
        MessageArchive(spark, tmp_path / "archive").read().select("topic", "msg_key")
    )
    assert_rows_equal(retained_df, [("tweets_content", "1"), ("tweets_info", "1")])

    capsys.readouterr()
    postflow("superseded --table ~/archive")
    assert [Path(path).name[:4] for path in capsys.readouterr().out.split()] == [
        "base",
        "base",
        "delt",
    ]


@pytest.mark.parametrize(
    "line, sql",
    [
        (
            "windows --source @statuses --keyword stream",
            live_sql.STREAM_KEYWORD_WINDOWS,
        ),
        (
            "spikes --source @statuses --routes @keyword_routes",
            live_sql.STREAM_KEYWORD_SPIKES,
        ),
        ("hashtags --source @statuses", live_sql.STREAM_TRENDING_HASHTAGS),
        ("sessions --source @statuses", live_sql.STREAM_AUTHOR_SESSIONS),
        ("pairs --source @topic_messages", live_sql.STREAM_JOIN_RECORDS),
        ("counts --source @topic_messages", live_sql.STREAM_LATEST_COUNTS),
    ],
    ids=lambda value: value.split()[0] if "--source" in value else "",
)
def test_track_then_show_matches_reference_sql(
    spark, postflow, tmp_path, awkward_data, line, sql
):
    postflow(f"track-{line} --destination ~/table --until-drained")
    postflow(f"show {line.split()[0]} --table ~/table --output ~/shown")
    assert_matches_sql(spark.read.parquet(str(tmp_path / "shown")), sql, awkward_data)


def test_other_publish_and_load_commands_write_output(
    spark, postflow, tmp_path, awkward_data
):
    def read_topics(store_dir):
        return TopicStore(spark, tmp_path / store_dir).read()

    postflow(
        "publish-routes --source @statuses --routes @keyword_routes --destination ~/routed --until-drained"
    )
    routed_df = read_topics("routed").selectExpr("topic", "string(payload)")
    assert_matches_sql(routed_df, publishing_sql.ROUTE_KEYWORDS_TO_TOPICS, awkward_data)

    postflow(
        "publish-once --source @statuses --destination ~/once --topic t --keyword stream --until-drained"
    )
    assert (
        read_topics("once").count()
        == read_topics("once").select("msg_key").distinct().count()
        > 0
    )

    postflow(
        "replay --source @topic_messages --destination ~/again --start 2024-03-06 --end 2024-03-07 --name n"
    )
    assert {row.topic[-7:] for row in read_topics("again").collect()} == {"_replay"}

    postflow(
        "subscribe --source @topic_messages --subscriptions @subscriptions --destination ~/in --until-drained"
    )
    assert {
        row.topic for row in read_topics("in/lab%2Falerts-subscription").collect()
    } == {"lab/alerts"}

    postflow("ingest --source @feed_lines --destination ~/feed")
    assert (
        feed.read_ingested_statuses(
            feed.get_feed_table(spark, tmp_path / "feed")
        ).count()
        > 0
    )

    postflow("load-posts --source @post_archive --archive ~/posts")
    assert post_archive.get_post_table(spark, tmp_path / "posts").read().count() > 0

    postflow("split-tables --source @statuses --destination ~/split --keyword stream")
    content_df, info_df = post_archive.read_record_tables(spark, tmp_path / "split")
    assert content_df.count() == info_df.count() > 0


def test_query_command_writes_full_result(spark, postflow, tmp_path, awkward_data):
    postflow(f"query top_posts --data {awkward_data} --output ~/result")
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "result")),
        reports_sql.TOP_POSTS,
        awkward_data,
    )


@pytest.mark.parametrize(
    "line, sql",
    [
        (
            "matching_tokens --source @statuses --keyword stream",
            reports_sql.MATCHING_TOKENS,
        ),
        (
            "keyword_overlap --source @statuses --routes @keyword_routes",
            reports_sql.KEYWORD_OVERLAP,
        ),
        (
            "subscription_backlog --source @topic_messages --subscriptions @subscriptions",
            reports_sql.SUBSCRIPTION_BACKLOG,
        ),
    ],
    ids=["keyword", "routes", "subscriptions"],
)
def test_reports_read_inputs_from_options(
    spark, postflow, tmp_path, awkward_data, line, sql
):
    postflow(f"report {line} --output ~/result")
    assert_matches_sql(spark.read.parquet(str(tmp_path / "result")), sql, awkward_data)


@pytest.mark.parametrize(
    "line", ["--help", "report --help", "report approx_frequent_tokens --help"]
)
def test_help_is_shown(postflow, capsys, line):
    with pytest.raises(SystemExit) as exc_info:
        postflow(line)
    assert exc_info.value.code == 0 and capsys.readouterr().out.startswith("usage:")


def test_concurrent_export_on_same_subscription_is_rejected(
    spark, postflow, tmp_path, capsys
):
    postflow(
        "backfill --source @statuses --destination ~/topics --topic t --keyword stream --name once"
    )
    args = cli.build_parser().parse_args(
        f"export --source {tmp_path}/topics --topic t --destination {tmp_path}/one".split()
    )
    active_query = args.command(spark, args)
    try:
        assert (
            postflow(
                "export --source ~/topics --topic t --destination ~/two --until-drained"
            )
            == 1
        )
    finally:
        active_query.stop()
    assert (
        "already has a reader" in capsys.readouterr().err
        and not (tmp_path / "two").exists()
    )


def test_validate_redrive_and_migrate_topic_store(
    spark, postflow, tmp_path, awkward_data, capsys
):
    postflow(
        "validate --source @topic_messages --destination ~/clean --until-drained --bytes-per-batch 1g"
    )
    postflow("redrive --store ~/clean")
    assert TopicStore(spark, tmp_path / "clean").read("tweets_info_retry").count() > 0

    postflow(
        "migrate --source @topic_messages --subscriptions @subscriptions --destination ~/new"
    )
    postflow(
        "export --source ~/new --topic tweets --destination ~/lines --until-drained"
    )
    backlog_sql = f"{consuming_sql.EXPORT_TOPIC_LINES} AND epoch(publish_time) > epoch(TIMESTAMP '2024-03-06')"
    line_count = assert_matches_sql(
        TextExportDestination(spark, tmp_path / "lines").read(),
        backlog_sql,
        awkward_data,
    )
    capsys.readouterr()
    postflow("export-files --destination ~/lines")
    assert (
        sum(
            Path(file).read_bytes().count(b"\n")
            for file in capsys.readouterr().out.split()
        )
        == line_count
        > 0
    )


def test_raw_feed_populates_watchlist_topic_and_post_archive(
    spark, postflow, tmp_path, raw_feed
):
    feed_options = "--source ~/feed --raw-feed --until-drained"
    postflow(
        f"publish-watchlist {feed_options} --destination ~/watched --topic t --keywords @keyword_routes"
    )
    matches_df = (
        TopicStore(spark, tmp_path / "watched")
        .read()
        .select("msg_key", "props.post_id")
    )
    assert_rows_equal(matches_df, [("live", "1"), ("stream", "1"), ("stream", "2")])

    postflow(f"publish-changes {feed_options} --destination ~/topics --keyword stream")
    postflow("update-posts --source ~/topics --destination ~/posts --until-drained")
    assert_rows_equal(
        post_archive.get_post_table(spark, tmp_path / "posts")
        .read()
        .select("id", "text"),
        [(1, "live stream")],
    )
