"""Split CSV lines whose number of fields is not known in advance."""

from pyspark.sql import Column
from pyspark.sql import functions as F

QUOTE = '"'
# Matches a quoted field (with inner quotes doubled) or an unquoted field, plus its trailing comma.
FIELD = r'("[^"]*+(?:""[^"]*+)*+"|[^,]*+),'


def split_fields(line: Column) -> Column:
    """Split a line into unquoted, untrimmed fields. Lines without quotes use a plain split."""
    fields = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(FIELD), 1)
    return F.when(line.contains(QUOTE), F.transform(fields, _unquote)).otherwise(
        F.split(line, ",")
    )


def _unquote(field: Column) -> Column:
    is_quoted = field.startswith(QUOTE) & field.endswith(QUOTE) & (field != QUOTE)
    inner = F.substr(field, F.lit(2), F.length(field) - 2)
    return F.when(
        is_quoted, F.replace(inner, F.lit(QUOTE * 2), F.lit(QUOTE))
    ).otherwise(field)
