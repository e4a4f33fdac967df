import pytest

from tests.llm.texts import DOCUMENT_SCHEMA


@pytest.fixture(scope="session")
def make_documents(spark):
    """Return a factory for documents DataFrames from `(doc_id, text[, lang[, source]])` rows."""

    def build_row(doc_id, text, lang="aa", source="web"):
        return doc_id, text, lang, source, None if text is None else len(text)

    def build_df(rows):
        return spark.createDataFrame(
            [build_row(*row) for row in rows], DOCUMENT_SCHEMA
        ).coalesce(2)

    return build_df
