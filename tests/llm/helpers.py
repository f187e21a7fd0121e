"""Small tables with the odd rows that every operator has to cope with."""

from pyspark.sql import DataFrame, SparkSession

#: Made up for the tests: null, empty, blank, repeated, very long and unusual texts.
ODD_TEXTS = [
    None,
    "",
    " \n\t ",
    "word",
    "word",
    "It's 3 o'clock,  said\n\nthe naïve café owner; ½ price!",
    "漢字 かな кириллица ΣΟΦΟΣ 😀",
    "<|endoftext|> in a text",
    "x" * 5000,
    "the same line again\n" * 400,
]


def odd_documents(spark: SparkSession) -> DataFrame:
    """Odd texts in a table whose other columns have names that operators use for results."""
    rows = [(i, t, "en" if i % 2 else None, -1, "old") for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, n_words long, spans string")


def no_documents(spark: SparkSession) -> DataFrame:
    return odd_documents(spark).limit(0)
