"""Small test corpora. All text, addresses and numbers are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

SCHEMAS = {
    "documents": pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()}
    ),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
    ),
    "conversations": pa.schema(
        {
            "conv_id": pa.int64(),
            "turn": pa.int64(),
            "role": pa.string(),
            "text": pa.string(),
        }
    ),
}

SYLLABLES = {
    "aa": "ka lo mi nu ta pe ri so wa he".split(),
    "bb": "str ück sch eid ölz grau pf ung ber tz".split(),
    "cc": "да не ро ми ту ка ль шо ве зы".split(),
}


def generate_text(seed, num_words, lang="aa"):
    """Generate deterministic pseudo-random text in a synthetic language."""
    rng = random.Random(f"{lang} {seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def replace_words(text, positions):
    """Return ``text`` with the words at ``positions`` replaced by placeholders."""
    return " ".join(
        f"x{i}" if i in positions else word for i, word in enumerate(text.split(" "))
    )


BENCHMARK_ITEMS = [
    (2, generate_text("long item", 25)),
    (10, "Short, ITEM!"),
    (11, "item"),
    (12, generate_text("long item", 12)),
    (12, generate_text("long item", 12)),
    (13, None),
    (14, "?! ..."),
]

EDGE_CASE_TEXTS = [
    None,
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "1234 ?!",
    "one",
    "ONE",
    "one two three four",
    "a\x00b \x1c\x1d c\x85d\xa0 \u2003 e\u3000\u3000 f\u2028\n\n  g ",
    "\ufeffÄÖ İstanbul ΟΔΟΣ ẞ e\u0301 \u0301 ﬁ 😀😀 👩\u200d👩\u200d👧 漢字かな ไทย 𝒳 ٣٤ ²",
    "It's  they'RE we've I'm you'll he'd don't 's ''s   \n\n\t x  ",
    "<|endoftext|> a<|startoftext|>b <|ENDOFTEXT|> <|endoftext|><|endoftext|>",
    "a" * 5000,
    "ab " * 700,
    " " * 300,
    "😀 ann.lee@mail.example.org, 10.0.0.1 and +1 (305) 555-0100; 4111 1111 1111 1111. \ufeffé",
    generate_text(1, 200),
    generate_text(1, 200),
    generate_text(1, 200).upper(),
    replace_words(generate_text(1, 200), {50}),
    replace_words(generate_text(1, 200), set(range(0, 200, 9))),
    f"{generate_text(2, 40)} {BENCHMARK_ITEMS[0][1].upper().replace(' ', ', ')} {generate_text(3, 40)}",
    f"{generate_text(4, 30, 'bb')} short-item {generate_text(5, 30, 'bb')}",
    generate_text(6, 60, "cc") * 2,
    generate_text(7, 40_000),
]
EDGE_CASE_DOCUMENTS = [
    (7 * i - 20, text, "aa" if i % 5 else None)
    for i, text in enumerate(EDGE_CASE_TEXTS)
]

EDGE_CASE_PAGES = [
    (1, "https://a.example/", "<p>same</p>"),
    (5, "https://b.example/a b\r\nWARC-Type: revisit", "<p>same</p>"),
    (3, None, "<p>same</p>"),
    (-4, "", None),
    (6, "https://c.example/é", ""),
    (
        7,
        "https://d.example/",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n\x00😀\r\n\r\n",
    ),
    (8, "https://e.example/", generate_text(8, 50_000)),
]


def write(directory, **tables):
    """Write each table's rows to a Parquet file in ``directory`` and return the directory path."""
    Path(directory).mkdir(parents=True, exist_ok=True)
    for table_name, rows in tables.items():
        records = [dict(zip(SCHEMAS[table_name].names, row)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, SCHEMAS[table_name]),
            Path(directory, f"{table_name}.parquet"),
        )
    return str(directory)


def read(directory, table_name, *columns):
    table = pq.read_table(
        Path(directory, f"{table_name}.parquet"), columns=list(columns)
    )
    return [tuple(row.values()) for row in table.to_pylist()]


def make_documents_df(spark, texts):
    """Build a documents DataFrame from ``(doc_id, text)`` tuples or plain texts, which use their index as the ID."""
    rows = [
        text if isinstance(text, tuple) else (i, text) for i, text in enumerate(texts)
    ]
    return make_table_df(spark, rows, "documents").select("doc_id", "text")


def make_table_df(spark, rows, table_name):
    records = [dict(zip(SCHEMAS[table_name].names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, SCHEMAS[table_name]))
