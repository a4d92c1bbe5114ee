"""Check that results are unchanged when every task that reads the documents fails once and is retried."""

import random

import pytest
from pyspark import TaskContext

from postflow.llm import lm_scoring, minhash, token_store
from postflow.llm.queries import WORD_TOKENIZER
from postflow.llm.segments import resolve_tokenizer_path
from postflow.session import new_scratch_path
from tests.llm.support import make_documents_df, replace_random_words, random_prose
from tests.support import assert_rows_equal


def groups(docs):
    return minhash.near_duplicates(docs)


def scores(docs):
    scored_df = lm_scoring.score(docs, lm_scoring.train(docs))
    return scored_df.selectExpr(
        "doc_id", "n_known", "round(base_score, 6)", "round(score, 2)"
    )


def stored_ids(docs):
    path = new_scratch_path(docs.sparkSession, "store")
    token_store.write_tokens(
        token_store.tokenize(docs, resolve_tokenizer_path(WORD_TOKENIZER), 1), path
    )
    return token_store.read_tokens(docs.sparkSession, path)


@pytest.mark.parametrize("job", [groups, scores, stored_ids])
def test_task_retries_do_not_change_results(spark, job):
    rng = random.Random(0)
    texts = [random_prose(rng, 200) for _ in range(10)]
    docs = make_documents_df(
        spark,
        list(enumerate(replace_random_words(rng, text, 0.005) for text in texts * 3)),
    )
    docs = docs.select("doc_id", "text").coalesce(2)

    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("made-up loss of an executor")

    assert_rows_equal(job(docs.mapInArrow(fail_once, docs.schema)), job(docs))
