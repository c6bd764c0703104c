"""Small test corpora. All text is synthetic."""

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Names that collide with the operators' internal columns, plus one that needs quoting.
COLLIDING_NAMES = (
    "key",
    "node",
    "component",
    "digest",
    "locator",
    "_metadata",
    "listed_key",
    "mixture_key",
    "Sort_Key",
    "part",
    "row",
    "kind",
    "spans",
    "line",
    "lines",
    "lane",
    "count",
    "size",
    "kept",
    "score",
    "label",
    "n_tokens",
    "a.b c",
)

_SYLLABLES = (
    "ba ce di fo gu ha je ki lo mu na pe qui ro su ta ve wi xo zu é ñu ßa".split()
)


def generate_text(rng: Random, num_words: int, words_per_line: int = 40) -> str:
    """Generate sentences of random pseudo-words, one sentence per line."""
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    lines = (
        " ".join(words[start : start + words_per_line])
        for start in range(0, num_words, words_per_line)
    )
    return "\n".join(f"{line.capitalize()}." for line in lines)


def replace_random_words(rng: Random, text: str, num_edits: int) -> str:
    """Return `text` with up to `num_edits` randomly chosen words replaced."""
    words = text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = "".join(rng.choices(_SYLLABLES, k=2))
    return " ".join(words)


def edge_case_texts() -> list[tuple[int | None, str | None]]:
    """Return (doc_id, text) rows covering nulls, empty, unusual and very long texts, and duplicate IDs and rows."""
    rng = Random(1)
    typical_text = generate_text(rng, 60)
    texts = [
        None,
        "",
        " ",
        "\n\n",
        "\t\x0b\x0c\r",
        "one",
        "ONE",
        "two words",
        "Éa",
        "éa",
        "no\xa0break space\x85\x1c",
        "😀 é 漢字 \U0010ffff\x00",
        "<|endoftext|> <s> a<|endoftext|>",
        "  lead   and trail  ",
        "mark▁inside",
        "it's 'll",
        "a\r\nb\r\na\r\n\na\r",
        "ab " * 400,
        "x" * 20_000,
        generate_text(rng, 40_000),
        generate_text(rng, 9_000, 9_000),
        typical_text,
    ]
    return [
        *enumerate(texts, start=-2),
        (19, typical_text),
        (19, generate_text(rng, 50)),
        (None, typical_text),
        (None, None),
    ]


def documents(
    spark: SparkSession, records: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text[, source]) tuples, adding the `COLLIDING_NAMES` columns."""
    rows = [
        (doc_id, text, None, source[0] if source else None, len(text or ""))
        for doc_id, text, *source in records
    ]
    colliding_columns = [F.lit(name).alias(name) for name in COLLIDING_NAMES]
    return (
        make_df(spark, rows, DOCUMENT_SCHEMA)
        .coalesce(num_partitions)
        .select("*", *colliding_columns)
    )


def reference_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}
