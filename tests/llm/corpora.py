"""Small synthetic corpora for tests."""

from collections import Counter
from collections.abc import Iterable
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = "ba de fi go lu ma né or pa qui ro sü ta ven wo".split()
STOP_WORDS = "the of a and in to is".split()

# The operators' output and intermediate column names, plus some edge-case names.
CONFLICTING_COLUMNS = (
    "_work_0",
    "_work_1_rule",
    "document",
    "label",
    "statistics",
    "score",
    "spans",
    "digest",
    "keep_bitmap",
    "n_lines",
    "N_WORDS",
    "kept_text",
    "removed_spans",
    "fingerprint",
    "count",
    "size",
    "target",
    "copies",
    "quality",
    "shard",
    "start",
    "words",
    "stratum",
    "odd.name",
)


def generate_prose(seed: int, n_words: int, avg_words_per_line: int = 45) -> str:
    """Generate sentences of synthetic words. Texts from different seeds share no long passages."""
    rng = Random(seed)
    parts = []
    is_sentence_start = True
    for _ in range(n_words):
        synthetic_word = "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4)))
        word = rng.choice(STOP_WORDS) if rng.random() < 0.3 else synthetic_word
        punctuation = rng.choices(["", ",", "."], [20, 1, 2])[0]
        separator = "\n" if rng.randrange(avg_words_per_line) == 0 else " "
        parts.append(
            (word.capitalize() if is_sentence_start else word) + punctuation + separator
        )
        is_sentence_start = punctuation == "."
    return "".join(parts).rstrip()


def generate_low_quality_text(seed: int, n_words: int) -> str:
    """Generate text with one of four quality defects, selected by the seed."""
    words = generate_prose(seed, n_words).split()
    return [
        " | ".join(words),
        " ".join(f"{word.upper()}!!" for word in words),
        " ".join(f"{word}###" for word in words),
        " ".join(words[:2] * (n_words // 2)),
    ][seed % 4]


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering null, empty and very long text, duplicate rows, and duplicate or null IDs."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c "),
        (9004, "word"),
        (9005, "Émile 日本語\xa0テキスト 🙂 \x00 İstanbul\x1cß\x85end"),
        (9006, generate_prose(9006, 30_000)),
        (9007, "x" * 60_000),
        (9008, generate_prose(9008, 80)),
        (9008, generate_prose(9008, 80)),
        (9009, generate_prose(9009, 70)),
        (9009, generate_prose(9010, 70)),
        (None, generate_prose(9011, 60)),
        (None, None),
        (-5, generate_prose(9012, 60)),
    ]


def documents(
    spark: SparkSession, rows: Iterable[tuple], extra_ddl: str = ""
) -> DataFrame:
    """Create a DataFrame of `doc_id`, `text` and the `extra_ddl` columns, in up to three partitions."""
    return spark.createDataFrame(
        list(rows), f"doc_id long, text string{extra_ddl}"
    ).coalesce(3)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("mine")))


def ascii_words(text: str | None) -> list[str]:
    return [word.decode() for word in (text or "").encode().split()]


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def collect_multiset(df: DataFrame) -> Counter:
    return Counter(map(tuple, df.collect()))


def write_tables(
    data_dir: Path, doc_rows: list[tuple], labels=(), benchmark_items=()
) -> str:
    """Write documents (id, text, lang, source), labels and benchmark items as Parquet tables."""
    string_type, long_type = pa.string(), pa.int64()
    tables = {
        "documents": (
            doc_rows,
            {
                "doc_id": long_type,
                "text": string_type,
                "lang": string_type,
                "source": string_type,
            },
        ),
        "labels": (
            labels,
            {"doc_id": long_type, "quality": pa.int32(), "toxic": pa.int32()},
        ),
        "benchmark": (benchmark_items, {"item_id": long_type, "text": string_type}),
    }
    for name, (rows, columns) in tables.items():
        records = [dict(zip(columns, row)) for row in rows]
        table = pa.Table.from_pylist(records, pa.schema(columns))
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)
