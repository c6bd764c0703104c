"""All names, addresses, numbers and keys in this file are synthetic test data."""

import hashlib
import re
from collections import Counter
from random import Random

from pyspark.sql import functions as F

from snapdelta.llm import queries
from snapdelta.llm.label_model import fit_label_model, fit_logistic
from snapdelta.llm.pii import detect_pii, redact_spans
from tests.llm.corpora import documents, edge_case_texts
from tests.support import bag, make_df


def extract_digits(span):
    return [int(character) for character in span if character.isdigit()]


def is_card(span):
    luhn_terms = [
        sum(divmod(digit * (1 + position % 2), 10))
        for position, digit in enumerate(reversed(extract_digits(span)))
    ]
    return 13 <= len(luhn_terms) <= 19 and sum(luhn_terms) % 10 == 0


BASE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda span: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda span: all(int(octet) <= 255 for octet in span.split(".")),
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda span: 9 <= len(extract_digits(span)) <= 15,
    ),
}


def find_base_spans(text):
    return tuple(
        (kind, *match.span())
        for kind, (pattern, is_valid) in BASE_PII_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    )


def test_base_spans_match_reference_regexes(spark):
    rng = Random(0)
    fragments = [
        *"@.. -+()_a😀\n",
        "0",
        "1",
        "00",
        "25",
        "255",
        "256",
        "0255",
        "10.0.",
        "1.2.3",
        "b.c",
    ]
    fragments.append("4111 1111 1111 1111")
    rows = [(100 + i, "".join(rng.choices(fragments, k=40))) for i in range(1_500)]
    rows += [
        *edge_case_texts(),
        *[(50, "a@b.c_d@e.f 1.2.3.4.5.6.7.8")] * 2,
        (None, "é😀 0.0.0.0"),
    ]
    result_rows = detect_pii(documents(spark, rows)).documents.collect()
    actual = [
        (
            row.doc_id,
            tuple(span[:3] for span in row.spans if span.kind in BASE_PII_RULES),
        )
        for row in result_rows
    ]
    assert bag(actual) == bag((doc_id, find_base_spans(text)) for doc_id, text in rows)
    assert {kind for _, doc_spans in actual for kind, _, _ in doc_spans} == set(
        BASE_PII_RULES
    )


def test_long_runs_and_many_matches_avoid_stack_overflow_and_quadratic_time(spark):
    texts = [
        "1 " * 200_000,
        "a" * 400_000 + "@",
        "a@b" + ".c" * 100_000,
        "1.1." + "7" * 400_000,
    ]
    texts.append("é 1.2.3.4," * 20_000)
    result = detect_pii(documents(spark, enumerate(texts))).documents
    assert bag(result.select("doc_id", F.size("spans"))) == bag(
        enumerate([0, 0, 1, 0, 20_000])
    )


def test_classifier_detects_spans_labelers_agree_on_without_false_positives(spark):
    pii_examples = {
        "Dear Maria Exampleson, hello": ("name", "Dear Maria Exampleson"),
        "call (212) 555-0147 today": ("local_phone", "(212) 555-0147"),
        'token = "0a1b2c3d4e5f60718293a4b5c6d7e8f9"': (
            "secret",
            "0a1b2c3d4e5f60718293a4b5c6d7e8f9",
        ),
        "pay to GB82 WEST 1234 5698 7654 32 now": (
            "iban",
            "GB82 WEST 1234 5698 7654 32",
        ),
        "write to kim [at] example [dot] org": (
            "spelled_email",
            "kim [at] example [dot] org",
        ),
        "ssn: 123-45-6789": ("ssn", "123-45-6789"),
        "host 2001:db8::17 is up": ("ipv6", "2001:db8::17"),
        "lives at 12 Invented Street": ("address", "12 Invented Street"),
    }
    non_pii_examples = [
        "commit 0a1b2c3d4e5f60718293a4b5c6d7e8f9",
        "under the General Public License",
        "Plain Capitalised Words",
        "at 12:30:45 sharp",
        "order 100 200 300",
        "number 4111 1111 1111 1112",
    ]
    texts = [*pii_examples, *non_pii_examples]
    findings = detect_pii(documents(spark, enumerate(texts)))
    actual = {
        texts[row.doc_id]: [
            (span.kind, texts[row.doc_id][span.start : span.end]) for span in row.spans
        ]
        for row in findings.documents.collect()
    }
    assert actual == {
        **{text: [span] for text, span in pii_examples.items()},
        **dict.fromkeys(non_pii_examples, []),
    }
    assert all(
        0.5 < accuracy < 1 for accuracy in findings.classifier.reliabilities.values()
    )


def test_expectation_maximisation_recovers_labeler_accuracies_without_labels():
    rng = Random(0)
    accuracies = (0.95, 0.8, 0.65)
    vote_counts = Counter()
    for _ in range(30_000):
        true_label = 1 if rng.random() < 0.3 else -1
        votes = tuple(
            (rng.random() < 0.8)
            * (true_label if rng.random() < accuracy else -true_label)
            for accuracy in accuracies
        )
        vote_counts["kind", votes] += 1
    model = fit_label_model(vote_counts, 3)
    assert all(
        abs(estimated - expected) < 0.02
        for estimated, expected in zip(model.accuracies, accuracies)
    )

    examples = {
        votes: (
            ("bias", *map(str, enumerate(votes))),
            count,
            model.posterior(kind, votes),
        )
        for (kind, votes), count in vote_counts.items()
    }
    weights = fit_logistic(list(examples.values()))
    logits = {
        votes: sum(map(weights.get, features))
        for votes, (features, _, _) in examples.items()
    }
    assert logits[1, 0, -1] > 0 > logits[-1, 1, 1]


def test_redaction_merges_overlapping_spans(spark):
    spans = [("ip", 8, 9), ("card", 2, 5), ("phone", 3, 6)]
    schema = "text string, spans array<struct<kind: string, start: long, end: long>>"
    df = make_df(spark, [("é😀23456789", spans), ("plain", []), (None, [])], schema)
    assert bag(df.select(redact_spans(df.text, df.spans))) == bag(
        [("é😀<card>67<ip>9",), ("plain",), (None,)]
    )


def test_tables_without_candidates(spark):
    assert detect_pii(documents(spark, [])).documents.collect() == []
    assert detect_pii(documents(spark, [(1, None)])).documents.first().spans == []


def test_job_reports_pii_in_the_corpus(spark, corpus_dir, corpus):
    result = queries.personal_data(spark, corpus_dir)
    count_columns = [f"n_{kind}" for kind in BASE_PII_RULES]
    assert result.dtypes == list(
        zip(
            ["doc_id", *count_columns, "base_sha256", "spans"],
            ["bigint"] * 5 + ["string"] * 2,
        )
    )
    rows = result.collect()
    assert sorted(row.doc_id for row in rows) == sorted(corpus)
    for row in rows:
        text = corpus[row.doc_id]
        base_spans = [":".join(map(str, span)) for span in find_base_spans(text)]
        assert [row[name] for name in count_columns] == [
            sum(span.startswith(kind) for span in base_spans) for kind in BASE_PII_RULES
        ]
        assert (
            row.base_sha256 == hashlib.sha256(",".join(base_spans).encode()).hexdigest()
        )
        token_matches = re.finditer(r'token\S* =\S* "(\w+)"', text, re.I)
        secret_spans = [
            f"secret:{match.start(1)}:{match.end(1)}" for match in token_matches
        ]
        assert row.spans.startswith(",".join(base_spans)) and set(secret_spans) <= set(
            row.spans.split(",")
        )
        assert re.search(r"\d", text) or row.spans == ""
