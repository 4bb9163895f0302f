"""Event-time clock carried across micro-batches.

Spark's own watermark moves once per micro-batch, so whether a reading is late
would depend on how the input was cut into batches.  Our streams define the
watermark per record: the greatest event time of the valid readings that
arrived before it, minus a delay.  Inside a batch that is the two-level
running maximum of :mod:`roadpace.operators.watermark`; across batches only
one number is needed, the greatest event time so far (epoch microseconds),
kept per batch in the sink.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import timecols
from ..operators import watermark as wm
from .runner import StreamSink

CLOCK_SCHEMA = T.StructType([T.StructField("max_event_us", T.LongType())])


class EventClock:
    def __init__(self, sink: StreamSink, delay: str = "5 seconds"):
        self.sink = sink
        self.delay = delay
        self.delay_us = timecols.duration_micros(delay)

    def high_before(self, batch_id: int) -> int | None:
        """Greatest event time committed by earlier batches (one aggregate value)."""
        row = self.sink.snapshot("clock", CLOCK_SCHEMA, batch_id).first()
        return row[0] if row else None

    def stamp(self, batch: DataFrame, batch_id: int, order: list[str], event: str,
              counts: Column) -> tuple[DataFrame, int | None, int | None]:
        """Add ``watermark`` per row and record this batch's high mark.

        Returns (stamped rows, watermark before the batch, watermark after it),
        the watermarks in epoch microseconds or None.
        """
        prior = self.high_before(batch_id)
        carry = F.timestamp_micros(F.lit(prior)) if prior is not None else None
        stamped = wm.arrival_watermark(batch, order, event=event, counts=counts, delay=self.delay, carry_max=carry)
        here = batch.filter(counts).agg(F.max(F.unix_micros(F.col(event)))).first()[0]
        high = max(x for x in (prior, here) if x is not None) if (prior is not None or here is not None) else None
        self.sink.write(self.sink.spark.createDataFrame([(high,)], CLOCK_SCHEMA), "clock", batch_id)
        before = prior - self.delay_us if prior is not None else None
        after = high - self.delay_us if high is not None else None
        return stamped, before, after

    def last_watermark(self) -> int | None:
        row = self.sink.snapshot("clock", CLOCK_SCHEMA).first()
        return row[0] - self.delay_us if row and row[0] is not None else None
