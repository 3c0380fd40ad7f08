"""sensorlens: temperature-station analytics and data quality on Spark.

The library is a set of DataFrame-to-DataFrame functions over one model of
weather-station readings (departments, zones, municipalities, stations,
sensors and observations).  ``sensorlens.plans.jobs`` wires them to tables
stored as Parquet in one folder.
"""

from sensorlens.model import Model, load_model
from sensorlens.params import Params

__all__ = ["Model", "Params", "load_model"]
__version__ = "0.1.0"
