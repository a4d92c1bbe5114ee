"""Results are unchanged when a task fails partway through and is retried."""

import pytest
from pyspark import TaskContext

from postflow.operators import publishing
from postflow.queries import live_sql, publishing_sql
from postflow.queries.workspace import Workspace, payload_text_column
from postflow.schemas import CONTENT_TOPIC, INFO_TOPIC
from postflow.session import settings
from postflow.sources.topics import TopicStore
from postflow.streaming import publishers, sessions
from tests.support import assert_matches_sql, drain


@pytest.fixture
def dying(spark, tmp_path):
    """Yield a transform that fails each task's first attempt after it has emitted some rows."""
    failure_marker_dir = tmp_path / "deaths"
    failure_marker_dir.mkdir()

    def fail_first_attempt(batches):
        task_context = TaskContext.get()
        for batch_index, batch in enumerate(batches):
            if batch_index == 2 and task_context.attemptNumber() == 0:
                (failure_marker_dir / str(task_context.taskAttemptId())).touch()
                raise RuntimeError("made-up loss of an executor")
            yield batch

    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        yield lambda df: df.mapInArrow(fail_first_attempt, df.schema)
    assert any(failure_marker_dir.iterdir())


def test_streaming_record_publisher_tolerates_task_retries(
    spark, tmp_path, awkward_data, dying
):
    statuses = dying(Workspace(spark, awkward_data).stream("statuses"))
    store = TopicStore(spark, tmp_path / "t")
    publishers.publish_records(
        statuses, store, CONTENT_TOPIC, INFO_TOPIC, "stream", drain(tmp_path)
    ).awaitTermination()
    published_df = store.read().select("topic", "msg_key", payload_text_column())
    assert_matches_sql(
        published_df, publishing_sql.PUBLISH_RECORD_STREAMS, awkward_data
    )


def test_batch_publication_tolerates_task_retries(spark, tmp_path, awkward_data, dying):
    statuses = dying(Workspace(spark, awkward_data).table("statuses"))
    store = TopicStore(spark, tmp_path / "t")
    store.publish(publishing.build_matching_text_messages(statuses, "tweets", "stream"))
    published_df = store.read().select("topic", "msg_key", payload_text_column())
    assert_matches_sql(published_df, publishing_sql.PUBLISH_TEXT_STREAM, awkward_data)


def test_stateful_query_tolerates_task_retries(spark, tmp_path, awkward_data, dying):
    statuses = dying(Workspace(spark, awkward_data).stream("statuses"))
    table = sessions.session_table(spark, tmp_path / "sessions")
    sessions.track_sessions(statuses, table, drain(tmp_path)).awaitTermination()
    assert_matches_sql(
        sessions.current_sessions(table), live_sql.STREAM_AUTHOR_SESSIONS, awkward_data
    )
