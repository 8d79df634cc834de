"""Display formatting for Brazilian phone numbers."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_replace, right

COUNTRY_CODE = "55"
_NATIONAL_DIGITS = 11


def format_phone(phone: Column) -> Column:
    """'+55 (21) 99876-0001' from any spelling of that number; never null.

    Eight or nine digits are a local number, and two more in front are its area code. A leading
    55 is a country code only while the number is too long without it, since 55 is an area code
    too. Anything shorter comes back as bare digits.
    """
    digits = regexp_replace(coalesce(phone.cast("string"), lit("")), r"\D++", "")
    national_number = right(
        regexp_replace(digits, rf"^(?:{COUNTRY_CODE}(?=\d{{10}}))++", ""),
        lit(_NATIONAL_DIGITS),
    )
    with_area_code = regexp_replace(
        national_number, r"^(\d\d)(\d{4,5})(\d{4})$", f"+{COUNTRY_CODE} ($1) $2-$3"
    )
    return regexp_replace(
        with_area_code, r"^(\d{4,5})(\d{4})$", f"+{COUNTRY_CODE} $1-$2"
    )
