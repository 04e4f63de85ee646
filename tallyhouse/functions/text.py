"""Text normalisation for matching variants of the same name."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def normalise_name(name: Column) -> Column:
    """Normalise a name's Unicode form, case and whitespace.

    Accents and punctuation are preserved. Spark has no Unicode normalisation, so non-ASCII names
    go through a pandas UDF: apply this to distinct names rather than to every row.
    """

    @F.pandas_udf("string")
    def to_nfc_upper(names: pd.Series) -> pd.Series:
        return names.str.normalize("NFC").str.upper()

    non_ascii_name = F.when(F.octet_length(name) > F.length(name), name)
    upper = F.coalesce(to_nfc_upper(non_ascii_name), F.upper(name))
    return F.trim(F.regexp_replace(upper, r"[ \t\r\n]+", " "))
