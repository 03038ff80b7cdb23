"""Small test corpora. All text is synthetic, including the toxic and low-quality examples."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stakeline.runtime.small_tables import create_small_dataframe

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>",
}
# Names that the operators use for their output and intermediate columns.
COLLIDING_COLUMN_NAMES = """
    label score kept trusted size draw row stratum offset target taken copy document fingerprint
    first component spans bytes tag anchor start host path rule verdict key keys ids decoded rank
    shard block part file digest n_words held_out count""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "Two WORDS",
    "ÄÖÜ İstanbul ǅ straße",
    "no\u00a0break \u00a0 and\u2003em\u3000 \u0085 space\x1c \x00nul",
    "🙂🙂 漢字かな 🙂 “quoted”—dash",
    "a b c d e a b c d e a b c d e f",
    "line\nline\n\n \nline\r\nline\r\n#*$%&|<>",
    "x" * 700,
    "ab" * 400,
    "it's  they'll\n\n\n  <|endoftext|> a  <|endoftext|>b 12,345.6!? '",
]


def generate_prose(rng: random.Random, num_words: int) -> str:
    """Generate random sentences with a skewed word distribution."""
    syllables = "ta re mi lo ku né sch an".split()

    def generate_word() -> str:
        if rng.random() < 0.35:
            return rng.choice(["the", "of", "and", "to", "in"])
        return "".join(rng.choices(syllables, k=rng.randint(1, 3)))

    separators = rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1], k=num_words)
    return (
        "".join(generate_word() + separator for separator in separators).strip() + "."
    )


def generate_edge_case_documents() -> list[tuple]:
    """Generate document rows with duplicates, shared passages, nulls and one very long text."""
    rng = random.Random(7)
    passage = generate_prose(rng, 60)
    base_texts = [generate_prose(rng, rng.randint(30, 300)) for _ in range(30)]
    long_text = generate_prose(rng, 1500)
    texts = [
        *base_texts,
        *EDGE_CASE_TEXTS,
        *[base_texts[0]] * 5,
        *(
            f"{generate_prose(rng, 20)} {passage} {generate_prose(rng, 20)}"
            for _ in range(8)
        ),
        long_text,
        long_text.upper().replace("É", "é") + " more",
        generate_prose(rng, 30_000),
    ]
    sources = ["big", "big", "big", "b", "Z", "é", "", None]
    rows = [(3 * i - 5, text, rng.choice(sources)) for i, text in enumerate(texts)]
    return [*rows, rows[1], (None, f"{passage} {generate_prose(rng, 30)}", "b")]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame from (doc_id, text) rows with an optional source."""
    padded = [(*row, None)[:3] for row in rows]
    return create_small_dataframe(
        spark, padded, "doc_id long, text string, source string"
    ).repartition(3)


def with_colliding_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with those used by the operators."""
    return df.withColumns(
        {name: lit("extra") for name in [*COLLIDING_COLUMN_NAMES, "a.b"]}
    )


def write_corpus(output_dir: Path, **tables: list[tuple]) -> str:
    """Write the corpus tables to Parquet with colliding columns. Omitted tables are empty."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = [
            dict(zip(schema.names, row, strict=False)) for row in tables.get(name, [])
        ]
        table = pa.Table.from_pylist(rows, schema)
        for column in COLLIDING_COLUMN_NAMES:
            table = table.append_column(
                column, pa.array(["extra"] * len(rows), pa.string())
            )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)
