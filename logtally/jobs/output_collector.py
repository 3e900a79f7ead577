"""Application that consumes the outputs of the four main applications as regular topics."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtally.functions.wire import decode_long, decode_text
from logtally.sources.records import LOG_ORDER, POSITION_COLUMNS, POSITION_SCHEMA
from logtally.sources.store import Table
from logtally.streaming.application import Application, Batch
from logtally.streaming.redeliveries import deduplicate_records

_OUTPUT_SCHEMA = (
    f"output_name string, msg_key string, msg_value string, {POSITION_SCHEMA}"
)

LATEST = Table(
    "latest", _OUTPUT_SCHEMA, keys=("output_name", "msg_key"), order=LOG_ORDER
)
FACTS = Table("facts", _OUTPUT_SCHEMA)

_COUNT_OUTPUTS = ("words", "colors")
_UPSERT_OUTPUTS = (*_COUNT_OUTPUTS, "balances")


class OutputCollector(Application):
    """Stores the latest total, count and balance per key, and every enriched purchase."""

    job = "output_collector"
    input_names = (*_UPSERT_OUTPUTS, "inner", "left")

    def _start_queries(self) -> None:
        records = reduce(DataFrame.unionByName, map(self._decoded, self.input_names))
        deduplicated = deduplicate_records(
            records, "topic", "msg_key", "msg_value", *POSITION_COLUMNS
        )
        self._each_batch(
            "outputs",
            deduplicated.withColumnRenamed("topic", "output_name"),
            self._keep,
        )

    def _decoded(self, name: str) -> DataFrame:
        value = F.col("msg_value")
        text = (
            decode_long(value).cast("string")
            if name in _COUNT_OUTPUTS
            else decode_text(value)
        )
        return (
            self.settings.inputs[name]
            .wire_records(self.spark)
            .withColumns(
                {
                    "topic": F.lit(name),
                    "msg_key": decode_text(F.col("msg_key")),
                    "msg_value": text,
                }
            )
        )

    def _keep(self, batch: Batch) -> None:
        records = batch.keep(batch.rows)
        is_upsert = F.col("output_name").isin(*_UPSERT_OUTPUTS)
        batch.commit.append(LATEST, LATEST.newest(records.filter(is_upsert)))
        batch.commit.append(FACTS, records.filter(~is_upsert))

    def holdings(self) -> DataFrame:
        """Return ``output_name``, ``msg_key`` and ``msg_value`` for all stored records.

        Counts are formatted as decimal strings.
        """
        snapshot = self.store("outputs").snapshot()
        return (
            snapshot.read(LATEST)
            .unionByName(snapshot.read(FACTS))
            .drop(*POSITION_COLUMNS)
        )
