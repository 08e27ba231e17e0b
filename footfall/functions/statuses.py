"""Predicates on a request's load-balancer and backend HTTP status codes."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

STATUS_COLUMNS = ("elb_status_code", "backend_status_code")


def is_success(statuses: Sequence[int] = (200,)) -> Column:
    """Check whether both status codes are in ``statuses``. Such a request is called a hit."""
    return F.col("elb_status_code").isin(*statuses) & F.col("backend_status_code").isin(
        *statuses
    )


def is_failure() -> Column:
    """Check whether either status code is 400 or above."""
    return (F.col("elb_status_code") >= 400) | (F.col("backend_status_code") >= 400)


def is_server_error() -> Column:
    """Check whether either status code is a 5xx."""
    return F.col("elb_status_code").between(500, 599) | F.col(
        "backend_status_code"
    ).between(500, 599)


def status_class(status: Column) -> Column:
    """Return the status class, '1xx' to '5xx', or 'other' for a code outside the HTTP range."""
    label = F.concat(F.floor(status / 100).cast("string"), F.lit("xx"))
    return F.when(status.between(100, 599), label).otherwise("other")
