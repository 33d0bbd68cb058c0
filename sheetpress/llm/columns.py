"""Output schema resolution for operators with passthrough columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


def resolve_output_columns(
    df: DataFrame, keep: Sequence[str], added_ddl: str
) -> tuple[list[str], StructType]:
    """Return the deduplicated ``keep`` column names, and their schema extended with the columns in ``added_ddl``.

    As with ``withColumn``, an added column replaces a passthrough column of the same name, ignoring case.
    """
    added_schema = StructType.fromDDL(added_ddl)
    passthrough_columns = [
        name for name in dict.fromkeys(keep) if name.lower() not in added_schema.names
    ]
    return passthrough_columns, StructType(
        [*df.select(*passthrough_columns).schema, *added_schema]
    )
