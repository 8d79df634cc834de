"""Profile the JSON paths and types in a collection of documents."""

import json
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    float: "number",
    bool: "boolean",
    type(None): "null",
}
_COUNTS_SCHEMA = pa.schema(
    {
        "json_path": pa.string(),
        "json_type": pa.string(),
        "value_count": pa.int64(),
        "document_count": pa.int64(),
    }
)


def profile_json_paths(deliveries: DataFrame, body_col: str = "body") -> DataFrame:
    """Count the values and documents for each ``json_path`` and ``json_type``.

    Paths look like '$.items[].name'. Bodies that are not a single JSON object are skipped. Spark's
    built-in functions descend only one level per pass, so tasks traverse the documents in Python
    instead and emit partial counts per path and batch for Spark to aggregate.
    """

    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    def extract_typed_paths(text: str) -> list[tuple[str, str]]:
        try:
            document = json.loads(text, parse_int=float, parse_constant=reject_constant)
        except (ValueError, RecursionError):
            return []
        nodes = [("$", document)] if isinstance(document, dict) else []
        for path, value in nodes:
            if isinstance(value, dict):
                nodes.extend(
                    (f"{path}.{name}", member) for name, member in value.items()
                )
            elif isinstance(value, list):
                nodes.extend((f"{path}[]", element) for element in value)
        return [(path, _JSON_TYPES[type(value)]) for path, value in nodes]

    def count_paths(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            value_counts, doc_counts = Counter(), Counter()
            for typed_paths in map(extract_typed_paths, batch.column(0).to_pylist()):
                value_counts.update(typed_paths)
                doc_counts.update(set(typed_paths))
            # A field name may contain an unpaired surrogate, which cannot be encoded as UTF-8.
            paths = [path.encode(errors="replace") for path, _ in value_counts]
            types = [json_type for _, json_type in value_counts]
            counts = [
                list(value_counts.values()),
                [doc_counts[key] for key in value_counts],
            ]
            yield pa.record_batch([paths, types, *counts], schema=_COUNTS_SCHEMA)

    return (
        deliveries.select(body_col)
        .dropna()
        .mapInArrow(count_paths, from_arrow_schema(_COUNTS_SCHEMA))
        .groupBy("json_path", "json_type")
        .agg(*(F.sum(name).alias(name) for name in ("value_count", "document_count")))
    )
