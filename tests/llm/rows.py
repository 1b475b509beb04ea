"""Small documents that the training-data tests build. All texts are made up
for the tests."""

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, sources=None, first_id=0):
    rows = [(i + first_id, t, None, (sources or ["s"] * len(texts))[i], None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def stored(spark, root, name="documents"):
    """A stored table and its rows as dictionaries."""
    df = spark.read.parquet(f"{root}/{name}.parquet")
    return df, [r.asDict() for r in df.collect()]
