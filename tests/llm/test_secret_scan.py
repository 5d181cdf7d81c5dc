"""The combined automaton against one regular expression per rule. All credentials here are made up for the test."""

from __future__ import annotations

import random
import re

import pytest

from tallyframe.llm import automaton, secret_scan

# Per kind: a plain search whose last group is the part that must be long enough.
SEARCHES = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6),
    "access": ("AKIA([A-Z0-9]+)", 16),
    "hex": ("([0-9a-f]+)", 24),
    "code_host_token": ("gh[pousr]_([A-Za-z0-9]+)", 36),
    "chat_token": ("xox[abprs]-([A-Za-z0-9-]+)", 10),
    "web_token": (r"eyJ[\w-]+\.eyJ[\w-]+\.([\w-]+)", 20),
    "private_key": ("-----BEGIN [A-Z ]*PRIVATE KEY----(-)", 1),
    "url_password": (r"://[^\s/:@]+:[^\s/:@]+(@)", 1),
}


def _one_by_one(text):
    """Every kind's matches by Python's own search, from left to right."""
    found = []
    for number, (kind, (search, least)) in enumerate(SEARCHES.items()):
        found += [(match.start(), number, match.end(), kind) for match in re.finditer(search, text, re.ASCII) if len(match[1]) >= least]
    return [(kind, start, end) for start, _, end, kind in sorted(found)]


def test_equals_one_search_per_rule():
    rng = random.Random(4)
    pieces = [
        "password", "PassWd", "secret", "token", "api_key", "APIKEY", "=", ":", " ", "'", '"', "abc", "ABCDEF", "0123456789abcdef", "AKIA", "akia", "é", "漢", "🙂", "\n", "x", "-", "_", ".",
        "ghp_", "A1b2C3d4E5" * 4, "xoxb-", "eyJ", "eyJa.eyJb.", "-----BEGIN ", "RSA ", "PRIVATE KEY-----", "://", "user", "@", "/",
    ]
    texts = ["".join(rng.choices(pieces, k=rng.randint(0, 40))) for _ in range(4000)]
    texts += ["", "token=token: abcdef", "token=ab secret=abcdef", "password==abcdef", "AKIA" + "Q" * 15, "AKIA" * 5, "f" * 23, "f" * 24, "api_key = 'abcdef'" + "é" * 9 + "token:ABCDEF"]
    scanner = automaton.Scanner(list(secret_scan.RULES))
    found = [secret_scan.text_spans(scanner, text) for text in texts]
    assert found == [_one_by_one(text) for text in texts]
    assert {kind for spans in found for kind, _, _ in spans} == set(SEARCHES)


@pytest.mark.parametrize("pattern", ["ab(cd)+", "a", "a*", "a(b", "ab)"])
def test_patterns_that_cannot_be_searched_are_refused(pattern):
    with pytest.raises(ValueError):
        automaton.Scanner([automaton.Rule("x", pattern)])


def test_the_leftmost_match_wins():
    assert automaton.Scanner([automaton.Rule("x", "abc|bd?cb")]).spans(b"abcb bcb") == [(0, 0, 3), (5, 0, 8)]


def test_every_row_keeps_its_columns(spark):
    rows = [(1, "token: abcdef é api_key=ABC123", "own"), (2, None, None), (None, "", "x"), (1, "word " * 200_000 + "secret=abcdef", "long")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kind string").coalesce(1)
    found = secret_scan.find_secrets(docs)
    assert [tuple(row[:3]) for row in found.collect()] == rows
    spans = [[tuple(span) for span in row.secrets] for row in found.collect()]
    assert spans == [[("assign", 0, 13), ("assign", 16, 30)], [], [], [("assign", 1_000_000, 1_000_013)]]
    masked = [row[0] for row in found.select(secret_scan.masked_text(found.text, found.secrets)).collect()]
    assert masked == ["*" * 13 + " é " + "*" * 14, None, "", "word " * 200_000 + "*" * 13]
    assert secret_scan.find_secrets(docs.limit(0)).count() == 0
