import pytest

from tests.llm.texts import DOCUMENT_SCHEMA, build_edge_case_corpus


@pytest.fixture(scope="session")
def corpus(table):
    """Return a factory that builds a corpus DataFrame from a ``{doc_id: text}`` mapping."""
    return lambda texts: table("doc_id long, text string", texts.items())


@pytest.fixture(scope="session")
def odd_texts():
    """Return the expected text for each ID in ``odd_docs`` after deduplication."""
    return {doc_id: text or "" for doc_id, text in build_edge_case_corpus().items()}


@pytest.fixture(scope="session")
def odd_docs(table):
    """Build the edge-case corpus with null IDs, duplicate rows and IDs, and extra columns
    whose names collide with output columns."""
    rows = [
        (doc_id, text, "en", "web") for doc_id, text in build_edge_case_corpus().items()
    ]
    rows += [
        *rows[:3],
        (0, None, None, None),
        (1, "", "de", None),
        (None, "no id", None, "web"),
    ]
    colliding_cols = [
        "row",
        "runs",
        "kept",
        "count",
        "score",
        "length",
        "component_id",
        "a.b",
    ]
    schema = DOCUMENT_SCHEMA + "".join(f", `{name}` string" for name in colliding_cols)
    return table(schema, [(*row, len(row[1] or ""), *colliding_cols) for row in rows])


@pytest.fixture(scope="session")
def no_docs(table):
    return table(DOCUMENT_SCHEMA, [])
