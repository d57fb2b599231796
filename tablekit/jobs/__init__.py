"""Runnable jobs: each takes a session and the folder holding the source tables
(``flight_movements``, ``airport_registry``, ``car_listings``, ``us_states`` as
Parquet) and returns the job's result as a DataFrame.

Jobs that write (table loads, refreshes, report exports, quarantine) write under the
session's warehouse folder (``spark.sql.warehouse.dir``).
"""
