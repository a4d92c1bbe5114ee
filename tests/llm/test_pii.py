"""Check PII detection against reference regexes and disclosing-term detection on synthetic data."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from postflow.llm import pii, queries
from tests.llm.support import (
    write_data_folder,
    make_documents_df,
    replace_random_words,
    edge_case_rows,
    random_prose,
    uses_python_udf,
    load_sample_rows,
)
from tests.support import assert_rows_equal

# Synthetic address and number fragments, concatenated at random to build test inputs.
FRAGMENTS = [
    *"ab_%+-@.. ()0125\n😀é",
    "a@b.c",
    "10.0.0.1",
    "256",
    "007",
    "4111 1111 1111 1111",
    "+1 (555) 010-9999",
]


def extract_digits(value):
    return [int(char) for char in value if char.isdigit()]


def passes_luhn(value):
    digits = extract_digits(value)[::-1]
    return (
        13 <= len(digits) <= 19
        and (sum(digits[0::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10
        == 0
    )


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: all(int(octet) <= 255 for octet in value.split(".")),
    ),
    "card": (r"[0-9]([ -]?[0-9])+", passes_luhn),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_report(text):
    text = text or ""
    spans_by_kind = [
        (
            [
                f"{kind}:{m.start()}:{m.end()}"
                for m in re.finditer(pattern, text)
                if is_valid(m[0])
            ]
            if kind != "email" or "@" in text
            else []
        )
        for kind, (pattern, is_valid) in RULES.items()
    ]
    return (
        *map(len, spans_by_kind),
        hashlib.sha256(",".join(sum(spans_by_kind, [])).encode()).hexdigest(),
    )


def test_identifiers_match_reference_regexes(spark, small_data, tmp_path):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(60))) for _ in range(600)]
    texts += [
        "a@b.c_d@e.f",
        "1 " * 30_000,
        "a@b" + ".c" * 30_000,
        "😀 10.0.0.1 " * 3000,
    ]
    rows = [
        *enumerate(texts, 20_000),
        *edge_case_rows(),
        *load_sample_rows(spark, small_data),
    ]
    actual_df = queries.personal_data_spans(
        spark, write_data_folder(spark, tmp_path, rows)
    )
    assert not uses_python_udf(actual_df)
    assert_rows_equal(
        actual_df.drop("spans"), [(row[0], *reference_report(row[1])) for row in rows]
    )


def test_disclosing_terms_are_generalised_or_removed(spark):
    # A fictional person. "Quillfeather" shares a prefix with other words, but "Zygmunt" does not.
    rng = random.Random(0)
    rows = [
        (i, f"{random_prose(rng, 20)} quiet doctor {random_prose(rng, 20)}")
        for i in range(200)
    ]
    rows += [
        (
            300 + i,
            f"{random_prose(rng, 30)} doctor Zygmunt Quillfeather, ZQ@example.org",
        )
        for i in range(6)
    ]
    rows += [
        (400, "😀 Ask doctor Quillfeather or ZYGMUNT."),
        (401, "Once only: b@example.org"),
        (None, None),
    ]
    docs = make_documents_df(spark, rows)
    terms_df = pii.find_disclosing_terms(docs)
    assert_rows_equal(
        terms_df.select("term", "replacement"),
        [("quillfeather", "qu*"), ("zygmunt", "[REMOVED]")],
    )
    sanitised = {
        row.doc_id: row.sanitised for row in pii.sanitise(docs, terms_df).collect()
    }
    assert sanitised[300].endswith(" doctor [REMOVED] qu*, [EMAIL]")
    assert [sanitised[400], sanitised[401], sanitised[None]] == [
        "😀 Ask doctor qu* or [REMOVED].",
        "Once only: [EMAIL]",
        "",
    ]
    assert all(sanitised[doc_id] == text for doc_id, text in rows[:200])


def test_sanitise_handles_overlaps_and_large_span_counts(spark):
    # Synthetic numbers. The first is a phone number that ends in an IP address.
    docs = make_documents_df(
        spark, [(1, "x +1 555 10.0.0.1 y"), (2, "é 10.0.0.1 " * 5000), (2, "é")]
    )
    sanitised_df = pii.sanitise(docs, pii.find_disclosing_terms(docs)).select(
        "sanitised", F.size("spans")
    )
    assert_rows_equal(
        sanitised_df, [("x [PHONE] y", 2), ("é [IP] " * 5000, 5000), ("é", 0)]
    )


def test_empty_input_returns_no_rows(spark):
    docs = make_documents_df(spark, [])
    assert pii.sanitise(docs, pii.find_disclosing_terms(docs)).collect() == []


def test_detects_disclosing_name_far_from_identifier(spark):
    # Synthetic letters with the name in the greeting and the email address in the signature.
    rng = random.Random(0)
    bodies = [random_prose(rng, 200) for _ in range(6)]
    rows = [(i, f"Dear {bodies[i % 6]} {'!' * i}") for i in range(100)]
    rows += [(200 + i, f"Dear Zygmunt, {bodies[i]} zq@example.org") for i in range(3)]
    rows += [(300 + i, f"Dear Xaver, {bodies[i]} xaver@example.org") for i in range(2)]
    rows += [(400 + i, f"Dear {bodies[i]} xaver@example.org") for i in range(2, 6)]
    docs = make_documents_df(spark, rows)
    terms_df = pii.find_disclosing_terms(docs)
    assert_rows_equal(
        terms_df.select("term", "disclosure"), [("zygmunt", 1.0), ("xaver", 1.0)]
    )
    sanitised = {
        row.doc_id: row.sanitised for row in pii.sanitise(docs, terms_df).collect()
    }
    assert sanitised[200] == f"Dear [REMOVED], {bodies[0]} [EMAIL]"
    assert sanitised[0] == rows[0][1]


def reference_terms(text):
    """Return regex matches for the lowercased terms outside email addresses."""
    masked_text = re.sub(RULES["email"][0], lambda match: " " * len(match[0]), text)
    return list(re.finditer(r"[^\W_]+", masked_text.lower()))


def reference_unsafe_terms(group_by_text, alpha=1.05):
    """Find unsafe terms by computing PMI over distinct texts. Texts in the same group are near-duplicates."""
    term_counts = Counter()
    entity_counts = Counter()
    cooccurrences = defaultdict(list)
    for text, group_id in group_by_text.items():
        terms = {
            form
            for term in reference_terms(text)
            for form in (term[0], term[0][:2] + "*")
        }
        entities = {match[0] for match in re.finditer(RULES["email"][0], text)}
        term_counts.update(terms)
        entity_counts.update(entities)
        for entity in entities:
            for term in terms:
                cooccurrences[entity, term].append(group_id)
    total = len(group_by_text)
    return {
        term
        for (entity, term), group_ids in cooccurrences.items()
        if len(set(group_ids)) > 1
        and math.log(
            len(group_ids) * total / (entity_counts[entity] * term_counts[term])
        )
        >= math.log(total / entity_counts[entity]) / alpha
    }


def test_spans_match_reference_pmi_and_duplicates_add_no_support(spark, tmp_path):
    # Fictional people, each named in one to four documents. A directory lists all but the first ten.
    rng = random.Random(0)
    people = [
        (
            f"{random_prose(rng, 1)}{rng.choice(['', 'x' * i])}q{i}".title(),
            f"p{i}@example.org",
        )
        for i in range(90)
    ]
    texts = [random_prose(rng, 60) for _ in range(200)] + [
        f"{random_prose(rng, 60)} {name}" for name, _ in people[::7]
    ]
    for i, (name, address) in enumerate(people):
        texts += [
            f"{name} {random_prose(rng, 80)} {address} Z{i}z" for _ in range(1 + i % 4)
        ]
    texts.append(", ".join(f"{name}: {address}" for name, address in people[10:]))
    group_by_text = {text: i for i, text in enumerate(texts)}
    for text, i in list(group_by_text.items())[:-1:3]:
        first, *middle, second_last, last = text.split()
        group_by_text[
            f"{first} {replace_random_words(rng, ' '.join(middle), 0.03)} {second_last} {last}"
        ] = i

    unsafe_terms = reference_unsafe_terms(group_by_text)
    assert (
        people[1][0].lower() in unsafe_terms
        and people[4][0].lower() not in unsafe_terms
    )
    assert len(unsafe_terms) < 3 * len(people)

    def reference_spans(text):
        matches = [("email", match) for match in re.finditer(RULES["email"][0], text)]
        for term in (term for term in reference_terms(text) if term[0] in unsafe_terms):
            matches.append(
                (
                    (
                        "removed"
                        if term[0][:2] + "*" in unsafe_terms or len(term[0]) < 3
                        else "generalised"
                    ),
                    term,
                )
            )
        return ",".join(
            f"{kind}:{match.start()}:{match.end()}" for kind, match in matches
        )

    rows = list(enumerate([*group_by_text] * 2))
    actual_df = queries.personal_data_spans(
        spark, write_data_folder(spark, tmp_path, rows)
    )
    assert_rows_equal(
        actual_df.select("doc_id", "spans"),
        [(doc_id, reference_spans(text)) for doc_id, text in rows],
    )
