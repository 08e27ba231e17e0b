"""Parse the device type, platform and browser from user-agent strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "(unknown)"

_PRODUCT_PATTERN = r"\A([^/]+)/(\d+)"


def parse_user_agent(user_agent: Column) -> dict[str, Column]:
    """Extract ``is_mobile``, ``platform``, ``browser`` and ``major_version`` from a non-null user agent.

    The platform is the first word of the first parenthesized comment. The browser is the last name/version token
    outside comments, because browsers list compatibility tokens before their own name.
    """
    stripped = F.regexp_replace(user_agent, r"[(\[][^)\]]*[)\]]?", "")
    product = F.try_element_at(
        F.filter(F.split(stripped, " "), lambda token: token.rlike(_PRODUCT_PATTERN)),
        F.lit(-1),
    )
    raw_fields = {
        "platform": F.regexp_extract(user_agent, r"\A[^(]*\(([A-Za-z]*)", 1),
        "browser": F.regexp_extract(product, _PRODUCT_PATTERN, 1),
        "major_version": F.regexp_extract(product, _PRODUCT_PATTERN, 2),
    }
    fields = {
        name: F.coalesce(F.nullif(value, F.lit("")), F.lit(UNKNOWN))
        for name, value in raw_fields.items()
    }
    return {"is_mobile": user_agent.contains("Mobile"), **fields}
