"""Small test corpora. All words, languages and pages are synthetic."""

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENTS = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
SYLLABLES = {
    "aa": "ka ro mi tu ne sha lo pe".split(),
    "bb": "zür gö brä wich keit pf st ung".split(),
    "cc": "ёж да ли ко мы ст ра ню".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "12 34 ...",
    "a b \U0001f600 \x00 İ ß",
    "x" * 70_000,
]

# Output and intermediate column names used by the operators, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "score lang_pred n_tokens fingerprint size length start offset sequence_id rank luck component kept cuts row rest "
    "content count left right bucket block ids label payload original norm shard target _block _size a.b"
).split()


def words(count: int, seed: object, language: str = "aa") -> list[str]:
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def generate_text(count: int, seed: object, language: str = "aa") -> str:
    return " ".join(words(count, seed, language))


def replace_words(
    original: list[str], positions: Iterable[int], tag: object = ""
) -> str:
    """Join the words into a text, replacing those at `positions` with unique tokens."""
    positions = set(positions)
    return " ".join(
        f"new{tag}x{i}" if i in positions else word for i, word in enumerate(original)
    )


def split(text: str | None) -> list[bytes]:
    """Lowercase A-Z and split on ASCII whitespace. Serves as the reference tokenizer."""
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


def to_binary_array(texts: Iterable[str | None]) -> pa.LargeBinaryArray:
    return pa.array([(text or "").encode() for text in texts], pa.large_binary())


def documents(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from (doc_id, text, lang, source) tuples. The last two fields are optional."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENTS.names, row)) for row in rows], DOCUMENTS
    )
    return spark.createDataFrame(table).repartition(num_partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS))
