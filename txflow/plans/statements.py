"""DuckDB reference SQL that the tests use to verify the Spark query results.

Each statement is a ``.sql`` file stored next to its query and named after it. It may use the views
in ``terms.sql`` and the ``$macros`` below. The statements favour readability over performance and
share no code with the Spark implementation.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent

_SQL_MACROS = {
    "json_object": """
        CASE WHEN json_valid(value_text) AND regexp_matches(value_text, '^\\s*[{]')
             THEN value_text::JSON END""",
    "record_fields": """
        body ->> 'transaction_id' AS transaction_id, body ->> 'account_id' AS account_id,
        body ->> 'merchant' AS merchant,
        CASE WHEN json_type(body, 'amount') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
               OR (body ->> 'amount') IN ('NaN', 'Infinity', '-Infinity')
             THEN try_cast(body ->> 'amount' AS DOUBLE) END AS amount,
        body ->> 'currency' AS currency, body ->> 'transaction_type' AS transaction_type,
        body ->> 'region' AS region, body ->> 'timestamp' AS timestamp,
        CASE WHEN json_type(body, 'is_flagged') = 'BOOLEAN'
             THEN (body ->> 'is_flagged') = 'true' END AS is_flagged,
        CASE WHEN json_type(body, 'metadata') = 'OBJECT'
             THEN try_cast(body -> 'metadata' AS MAP(VARCHAR, VARCHAR)) END AS metadata""",
    "instant": """
        CASE WHEN regexp_full_match(@, '\\d{4}-\\d\\d-\\d\\d[T ].*(Z|[+-]\\d\\d(:?\\d\\d)?)')
             THEN try_cast(@ AS TIMESTAMPTZ) AT TIME ZONE 'UTC'
             WHEN regexp_full_match(@, '\\d{4}(-\\d\\d(-\\d\\d([T ][\\d:.]+)?)?)?')
             THEN try_cast(@ || substr('0000-01-01', length(@) + 1) AS TIMESTAMP) END""",
    "verdict_and_enrichment": """
        amount BETWEEN 0.01 AND 1000000 AS amount_ok,
        currency IN ('USD', 'EUR', 'GBP', 'JPY', 'CAD', 'AUD') AS currency_ok,
        transaction_type IN ('PURCHASE', 'REFUND', 'TRANSFER', 'WITHDRAWAL', 'DEPOSIT') AS type_ok,
        transaction_id IS NOT NULL AND account_id IS NOT NULL AND event_ts IS NOT NULL AS rest_ok,
        CASE WHEN amount_ok AND currency_ok AND type_ok AND rest_ok THEN NULL
             WHEN NOT amount_ok THEN 'AMOUNT_OUT_OF_RANGE'
             WHEN NOT currency_ok THEN 'INVALID_CURRENCY'
             WHEN NOT type_ok THEN 'INVALID_TRANSACTION_TYPE'
             ELSE 'MISSING_REQUIRED_FIELD' END AS dq_reason,
        CASE WHEN dq_reason IS NULL THEN 'VALID' ELSE 'INVALID' END AS dq_status,
        CASE WHEN is_flagged THEN 0.9 WHEN amount > 10000 THEN 0.7
             WHEN amount > 1000 THEN 0.4 ELSE 0.1 END::DOUBLE AS risk_score,
        CASE currency WHEN 'EUR' THEN 1.08 WHEN 'GBP' THEN 1.27 WHEN 'JPY' THEN 0.0067
             WHEN 'CAD' THEN 0.74 WHEN 'AUD' THEN 0.65 ELSE 1 END::DOUBLE AS fixed_rate,
        amount * fixed_rate AS amount_usd,
        try_cast(amount_usd AS DECIMAL(18, 6)) AS usd,
        event_ts::DATE AS processing_date, hour(event_ts)::INTEGER AS processing_hour,
        time_bucket(INTERVAL 5 MINUTE, event_ts) AS window_start,
        window_start + INTERVAL 5 MINUTE AS window_end,
        metadata['source'] AS source,
        CASE WHEN metadata IS NOT NULL THEN coalesce(array_to_string(
            [concat_ws('=', name, metadata[name]) FOR name IN list_sort(map_keys(metadata))], ';'
        ), '') END AS metadata_text""",
    "record_columns": """
        transaction_id, account_id, merchant, amount, currency, transaction_type, region,
        timestamp, is_flagged, metadata_text""",
    "five_measures": """
        count(*) AS tx_count, sum(usd)::DOUBLE AS total_volume_usd,
        sum(usd)::DOUBLE / count(*) AS avg_amount_usd, max(risk_score) AS max_risk_score,
        count(*) FILTER (is_flagged) AS flagged_count""",
}


def list_sql_queries() -> dict[str, Path]:
    """Return a mapping from query name to reference SQL file."""
    return {file.stem: file for file in sorted(_SQL_DIR.glob("*/*.sql"))}


def load_sql(query_name: str) -> str:
    """Load and render a query's reference SQL, which expects views named after the input tables."""
    return render_sql(list_sql_queries()[query_name].read_text(encoding="utf-8"))


def render_sql(select_sql: str) -> str:
    """Make a SELECT self-contained by prepending the shared CTEs and expanding macros."""
    shared_ctes = (_SQL_DIR / "terms.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\$(\w+)(\([^()]*\))?",
        _expand_macro,
        f"WITH\n{shared_ctes}SELECT * FROM (\n{select_sql})",
    )


def _expand_macro(use: re.Match[str]) -> str:
    """Return the matched macro's SQL with each ``@`` replaced by its argument, if any."""
    return _SQL_MACROS[use[1]].replace("@", use[2] or "")
