"""Match new and updated text against all saved keyword searches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws

from siftwell.functions.cleaning import null_word_to_null
from siftwell.functions.text import token_set
from siftwell.operators import changes
from siftwell.operators.saved.words import join_on_all_words, distinct_query_words
from siftwell.schema import Index
from siftwell.sources.table import Table
from siftwell.streaming.consumer import Consumer
from siftwell.streaming.ledger import EventLedger

# Compact the alerts table after this many appended batches.
_COMPACT_AFTER = 200


class SearchAlerts(Consumer):
    """Maintains one alert per search and document, with the first matching event (`first_seq`) and match count (`events`).

    An event matches a search if the text fields in its own payload contain every word of the search's `query_text`.
    Later updates and deletes do not retract an alert. Each batch appends only its own alerts, which are merged on read.
    """

    def __init__(
        self, spark: SparkSession, path: str, index: Index, searches: DataFrame
    ) -> None:
        super().__init__(path)
        self._index = index
        self._searches = distinct_query_words(searches, token_set("query_text"))
        self._texts = EventLedger(spark, f"{path}/texts", "seq")
        self._alerts = Table(spark, f"{path}/alerts")

    def read(self) -> DataFrame:
        """Return the alerts aggregated over all batches so far."""
        return self._added_up(self._alerts.read())

    def prepare(self, events: DataFrame) -> DataFrame:
        index = self._index
        upserts = changes.with_payload_map(
            events.where((col("entity") == index.name) & ~changes.is_delete())
        )
        if index.soft_delete:
            upserts = upserts.where(~changes.is_soft_delete(index.soft_delete))
        text = concat_ws(
            " ",
            *(
                null_word_to_null(changes.get_payload_value(field.name))
                for field in index.text_fields
            ),
        )
        return upserts.select(
            "seq", col("entity_id").alias(index.id_column), text.alias("text")
        ).where("text != ''")

    def write_batch(self, batch: DataFrame, label: str) -> None:
        self._texts.admit(batch, label)
        if len(self._alerts.append_properties()) >= _COMPACT_AFTER:
            self._alerts.replace(self.read())
        tokenized = self._texts.written(label).withColumn("text", token_set("text"))
        matches = join_on_all_words(tokenized, "text", "seq", self._searches)
        self._alerts.append(
            self._added_up(matches.selectExpr("*", "seq AS first_seq", "1 AS events")),
            label,
        )

    def _added_up(self, alerts: DataFrame) -> DataFrame:
        agg_exprs = (
            F.min("first_seq").alias("first_seq"),
            F.sum("events").alias("events"),
        )
        return alerts.groupBy("search_id", self._index.id_column).agg(*agg_exprs)
