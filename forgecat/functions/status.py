"""HTTP status classes of the two feeds' attempt logs."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def enrichment_class(status: Column, decodes: Column) -> Column:
    """found / undecodable / not_found / rate_limited / server_error /
    no_response / fatal for one enrichment request."""
    return (F.when(status.isNull(), "no_response")
            .when(status == 200, F.when(decodes, "found").otherwise("undecodable"))
            .when(status == 404, "not_found")
            .when(status.isin(403, 429), "rate_limited")
            .when(status.between(500, 599), "server_error")
            .otherwise("fatal"))


def retryable_status(status: Column) -> Column:
    """No response, a rate limit or a server error; never NULL."""
    return status.isNull() | status.isin(403, 429) | status.between(500, 599)


def search_reason(status: Column, decodes: Column) -> Column:
    """ok / undecodable / rate_limited / server_error / no_response / fatal
    for one search request."""
    return (F.when(status.isNull(), "no_response")
            .when(status == 200, F.when(decodes, "ok").otherwise("undecodable"))
            .when(status.isin(403, 429), "rate_limited")
            .when(status.between(500, 599), "server_error")
            .otherwise("fatal"))
