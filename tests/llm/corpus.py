"""A small synthetic corpus, plus edge-case rows that every operator must handle."""

import random
import re
import zlib

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from linkwalk.runtime.session import create_local_dataframe

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>",
}
SYLLABLES = {
    "en": "th er on an ing ly ed st".split(),
    "de": "sch ung keit ver ein ü ach zu".split(),
}
# Nonsense words used as placeholders for insults.
INSULTS = ["grobnik", "grobnak", "grobnuk", "zarflax", "quibbox"]
LONG_TEXT = " ".join(f"w{i % 50_021}" for i in range(200_000))

EDGE_CASE_DOCUMENTS = [
    (1001, None, "en", "src1"),
    (1002, "", None, None),
    (1003, " \t\r\n\x0b\x0c ", "de", "src2"),
    (1004, "One", "en", "src0"),
    (1005, "two joined\x1cWORDS Ünd É 😀 \x00 <|endoftext|>", "de", "src11"),
    (1006, LONG_TEXT, None, "src17"),
    (1007, "12 + 34 = ?", "en", "elsewhere"),
    (None, "a text without an id", "en", "src3"),
    (None, None, None, None),
    (1008, "the very same row twice", "en", "src4"),
    (1008, "the very same row twice", "en", "src4"),
    (1008, "the same id with other words", "en", "src4"),
    (1009, "the very same row twice", "xx", "src5"),
    (-(2**63), "漢字かな交じり文を区切らずに書く", None, "src6"),
]
EDGE_CASE_ITEMS = [
    (20, None),
    (21, ""),
    (None, "without an id"),
    (22, "Same row"),
    (22, "same row"),
]


def table(spark, name, rows):
    return create_local_dataframe(spark, rows, SCHEMAS[name]).coalesce(3)


def make_texts_df(spark, texts):
    return table(
        spark,
        "documents",
        [(doc_id, text, "en", "src0") for doc_id, text in enumerate(texts)],
    )


def write_corpus(folder, **tables):
    """Write all tables to Parquet, adding ``n_chars`` to documents. Omitted tables are written empty."""
    arrow_types = {"long": pa.int64(), "int": pa.int32(), "string": pa.string()}
    arrow_types["array<float>"] = pa.list_(pa.float32())
    for name, ddl in SCHEMAS.items():
        schema = pa.schema(
            {
                field: arrow_types[dtype]
                for field, dtype in map(str.split, ddl.split(","))
            }
        )
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        arrow_table = pa.Table.from_pylist(rows, schema)
        if name == "documents":
            arrow_table = arrow_table.append_column(
                "n_chars", pc.utf8_length(arrow_table["text"]).cast(pa.int64())
            )
        pq.write_table(arrow_table, folder / f"{name}.parquet")
    return str(folder)


def prose(rng, n_words, lang="en"):
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
        for _ in range(n_words)
    )


def generate_synthetic_corpus():
    """Generate a corpus that includes near-duplicates and leaked benchmark items.

    Every sixth base document is toxic and every seventh is low quality.
    """
    rng, documents, labels = random.Random(0), [], []
    for doc_id in range(360):
        lang = rng.choice(list(SYLLABLES))
        is_toxic = doc_id % 6 == 0
        is_low_quality = doc_id % 7 == 0
        words = prose(rng, rng.randint(30, 160), lang).split()
        for _ in range(3 * is_toxic):
            words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
        documents.append(
            (
                doc_id,
                ("$$$ " if is_low_quality else " ").join(words),
                lang,
                f"src{doc_id % 20}",
            )
        )
        if doc_id % 11 < 8:
            labels.append((doc_id, int(not is_low_quality), int(is_toxic)))
    items = [(item_id, prose(rng, 30)) for item_id in range(8, 13)]
    documents += [
        (400 + n, documents[n][1].replace(" ", "\n "), "en", "src0")
        for n in range(1, 6)
    ]
    documents += [
        (500 + n, f"{prose(rng, 40)} {text}", "en", "src1") for n, text in items
    ]
    return {
        "documents": documents + EDGE_CASE_DOCUMENTS,
        "labels": labels + [(None, 1, 1), (1, None, None), (2, 1, 0), (99_999, 0, 1)],
        "benchmark": items + EDGE_CASE_ITEMS,
        "pages": [(1, None, None), (None, "u", ""), (2, "u", "<p"), (2, "u", "<p")],
        "embeddings": [
            (vec_id, [rng.gauss(vec_id % 5, 1) / 9 for _ in range(64)])
            for vec_id in range(300)
        ],
    }


def tokenize(text):
    """Lowercase ASCII letters and split on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())


def in_fold(doc_id, n_folds, fold):
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % n_folds == fold


def assert_gradients(loss_fn, parameters, gradients):
    """Check a sample of each gradient's entries against central finite differences."""
    rng = random.Random(0)
    for name, array in parameters.items():
        for index in rng.sample(range(array.size), min(array.size, 12)):
            original, losses = array.flat[index], []
            for delta in (1e-6, -1e-6, 0):
                array.flat[index] = original + delta
                losses.append(loss_fn())
            assert (
                abs((losses[0] - losses[1]) / 2e-6 - gradients[name].flat[index]) < 1e-6
            ), name
