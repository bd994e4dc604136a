"""Small synthetic corpora and pure Python reference implementations of the operators."""

import random
import re
from collections.abc import Iterable, Sequence
from importlib.resources import files
from itertools import combinations
from pathlib import Path
from string import ascii_lowercase, ascii_uppercase

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    },
    "labels": {"doc_id": "int64", "quality": "int32", "toxic": "int32"},
    "pages": {"page_id": "int64", "url": "string", "html": "string"},
    "conversations": {
        "conv_id": "int64",
        "turn": "int64",
        "role": "string",
        "text": "string",
    },
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "ONE",
    "Éa éa",
    "a b c d",
    "a b c d e",
    "a a a a a a a",
    "no\xa0break\x85here\x1f x\x00y \U0001f600\U0001f600 漢字",
    "line\n\nline\nline \r\nline\r\n \n \n#*$%&|<>",
    "x" * 5000,
]

COMMON_WORDS = ["the", "of", "and", "to", "a", "in", "is", "that"]

# Harmless placeholders for insults.
TOXIC_WORDS = ["grumblewort", "snarkle", "blightface", "dunderpuff"]


def prose(seed: int, words: int = 120) -> str:
    """Generate sentences of random pseudo-words, with about a third of the words from `COMMON_WORDS`."""
    rng = random.Random(seed)

    def generate_word() -> str:
        if rng.random() < 0.35:
            return rng.choice(COMMON_WORDS)
        return "".join(
            rng.choice("bdfgklmnprst") + rng.choice("aeiou")
            for _ in range(rng.randint(2, 3))
        )

    lengths = [12] * (words // 12) + [words % 12] * bool(words % 12)
    return " ".join(
        " ".join(generate_word() for _ in range(length)).capitalize() + "."
        for length in lengths
    )


def replace_random_words(
    text: str, n_replacements: int, seed: int, words: Sequence[str] = ()
) -> str:
    """Replace randomly chosen words with samples from `words`, or with generated words if none are given."""
    rng, tokens = random.Random(seed), text.split()
    for index in rng.sample(range(len(tokens)), n_replacements):
        tokens[index] = rng.choice(words) if words else f"edit{rng.getrandbits(40)}"
    return " ".join(tokens)


def junk(seed: int) -> str:
    """Generate low-quality text: all caps, symbol noise, a navigation menu or repeated words."""
    words = prose(seed).split()
    variants = [
        [f"{word.upper()}!!" for word in words],
        [f"{word}###" for word in words],
        [f"{word} |" for word in words if word not in COMMON_WORDS],
        [word for word in words[:4] for _ in range(30)],
    ]
    return " ".join(variants[seed % len(variants)])


def make_arrow_table(name: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table with the schema `SCHEMAS[name]`. Missing trailing columns are filled with nulls."""
    return pa.Table.from_pylist(
        [dict(zip(SCHEMAS[name], row)) for row in rows],
        pa.schema(SCHEMAS[name].items()),
    )


def table(spark: SparkSession, name: str, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows))


def write_corpus(corpus_dir: Path, **rows: Iterable[Sequence]) -> str:
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, rows.get(name, [])), corpus_dir / f"{name}.parquet"
        )
    return str(corpus_dir)


def run_duckdb_query(query: str, corpus_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.read_parquet(f"{corpus_dir}/{name}.parquet").create_view(name)
        return conn.sql(query).to_arrow_table()


def run_reference_sql(name: str, corpus_dir: str) -> pa.Table:
    return run_duckdb_query(
        files("wardlake.llm").joinpath("sql", f"{name}.sql").read_text(), corpus_dir
    )


def shingle_set(text: str | None, width: int = 5) -> set[tuple[str, ...]]:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase)),
    )
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
        if words
    }


def brute_force_similar_pairs(
    texts: dict[int, str | None], width: int = 5, percent: int = 80
) -> set[tuple[int, int]]:
    sets = {doc_id: shingle_set(text, width) for doc_id, text in sorted(texts.items())}
    return {
        (left, right)
        for left, right in combinations(sets, 2)
        if (overlap := len(sets[left] & sets[right]))
        and 100 * overlap >= percent * len(sets[left] | sets[right])
    }


def brute_force_components(
    texts: dict[int, str | None], width: int = 5, percent: int = 80
) -> list[tuple[int, int, int]]:
    """Return (doc_id, n_shingles, component_id) for each document by comparing all pairs."""
    labels = {doc_id: doc_id for doc_id in texts}
    edges = brute_force_similar_pairs(texts, width, percent)
    while unmerged_edges := [
        (left, right) for left, right in edges if labels[left] != labels[right]
    ]:
        for left, right in unmerged_edges:
            labels[left] = labels[right] = min(labels[left], labels[right])
    return [
        (doc_id, len(shingle_set(text, width)), labels[doc_id])
        for doc_id, text in sorted(texts.items())
    ]


def get_executed_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def runs_python(rows: DataFrame) -> bool:
    return bool(re.search("Python|InPandas|InArrow", get_executed_plan(rows)))
