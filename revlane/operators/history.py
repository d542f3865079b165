"""What was known about each contract, and when: the versions that booking exports delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlane.sources.schemas import LEDGER_COLUMNS


def contract_history(contracts: DataFrame, loaded: DataFrame) -> DataFrame:
    """Every version of each contract with the time it held: the ledger columns, ``version``, ``valid_from``, ``valid_to``.

    ``loaded`` holds the valid lines of the exports (ledger columns, ``received_at``,
    ``file_path``, ``line_no``).  A contract's first version is its ledger row, if it has
    one, known since ever (``valid_from`` NULL).  Each delivery then adds the line that
    wins there: greatest ``file_path``, then last line.  A version that changes nothing is
    left out, so a value that changes and changes back gives three versions.

    All windows share one partitioning and order, so the ledger is shuffled and sorted
    once.  A contract's rows pass by as a stream, however often it is restated.
    """
    delivery = ["received_at", "file_path", "line_no"]
    rows = contracts.select(*LEDGER_COLUMNS).unionByName(loaded.select(*LEDGER_COLUMNS, *delivery), allowMissingColumns=True)
    order = Window.partitionBy("contract_id").orderBy(*(F.col(c).asc_nulls_first() for c in delivery))
    values = F.struct(*(c for c in LEDGER_COLUMNS if c != "contract_id"))
    last_of_delivery = ~F.lead("received_at").over(order).eqNullSafe(F.col("received_at"))
    # A contract's newest row always counts; copies of its ledger row, which no delivery brought, count once.
    ends = rows.select("*", last_of_delivery.alias("wins"), F.lead("contract_id").over(order).isNull().alias("newest"))
    won = ends.where("wins OR newest").select("*", (~values.eqNullSafe(F.lag(values).over(order))).alias("new"))
    return won.where("new").select(
        *LEDGER_COLUMNS,
        F.row_number().over(order).alias("version"),
        F.col("received_at").alias("valid_from"),
        F.lead("received_at").over(order).alias("valid_to"),
    )
