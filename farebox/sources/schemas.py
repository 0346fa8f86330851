"""Explicit schemas of every input table; nothing is inferred at read time."""

from __future__ import annotations

from pyspark.sql.types import (BooleanType, DateType, DoubleType, IntegerType, LongType,
                               StringType, StructField, StructType, TimestampNTZType)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


_VERSIONED = (("scenario_id", IntegerType()), ("valid_from", DateType()), ("valid_to", DateType()))
_COUNTS = tuple((c, IntegerType()) for c in ("lc", "mc", "hc", "ehc", "single", "double"))
WEEKDAYS = ("monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday")

TRIPS = _schema(("route_id", LongType()), ("trip_id", LongType()), ("mvn", StringType()),
                ("variant_name", StringType()), ("transport_type", StringType()),
                ("registry_type", StringType()), ("agency_id", LongType()),
                ("agency_group", StringType()), *_VERSIONED)

STOPS = _schema(("stop_id", LongType()), ("site_id", LongType()), ("stop_lat", DoubleType()),
                ("stop_lon", DoubleType()), ("log_id", LongType()), *_VERSIONED)

TRIP_STOPS = _schema(("trip_id", LongType()), ("stop_sequence", IntegerType()),
                     ("stop_id", LongType()), ("stop_length_graph", DoubleType()),
                     ("log_id", LongType()), *_VERSIONED)

SERVICES = _schema(("service_id", LongType()), ("route_id", LongType()),
                   *((d, BooleanType()) for d in WEEKDAYS),
                   ("service_date_start", DateType()), ("service_date_end", DateType()),
                   ("valid_from", DateType()), ("valid_to", DateType()))

TIMETABLE = _schema(("trip_id", LongType()), ("service_id", LongType()), ("time", StringType()),
                    ("num_of_trips", IntegerType()), ("log_id", LongType()), *_VERSIONED)

FLEET = _schema(("route_id", LongType()), ("service_id", LongType()), *_COUNTS, *_VERSIONED)

VEHICLE_CAPACITIES = _schema(("agency_id", LongType()), ("transport_type", StringType()),
                             *((c, DoubleType()) for c in
                               ("lc", "mc", "hc", "ehc", "single", "double", "train")))

ONOFF = _schema(("service_date", DateType()), ("timestamp_on", TimestampNTZType()),
                ("mode_id", IntegerType()), ("route_id", LongType()),
                ("trip_id_on", LongType()), ("stop_sequence_on", IntegerType()),
                ("stop_id_on", LongType()), ("trip_id_off", LongType()),
                ("stop_sequence_off", IntegerType()), ("stop_id_off", LongType()),
                ("cnt", DoubleType()), ("loaded_at", TimestampNTZType()))

ARRIVALS = _schema(("service_date", DateType()), ("route_id", LongType()), ("trip_id", LongType()),
                   ("grafic", LongType()), ("trip_num", IntegerType()),
                   ("stop_sequence", IntegerType()), ("arrival_time", TimestampNTZType()))

FORECAST_LINES = _schema(("file_name", StringType()), ("line_no", LongType()), ("line", StringType()))

APPOINTMENTS = _schema(("patient_id", DoubleType()), ("appointment_id", LongType()),
                       ("gender", StringType()), ("scheduled_day", StringType()),
                       ("appointment_day", StringType()), ("age", IntegerType()),
                       ("neighbourhood", StringType()),
                       *((c, IntegerType()) for c in ("scholarship", "hipertension", "diabetes",
                                                      "alcoholism", "handcap", "sms_received")),
                       ("no_show", StringType()))

INVOICES = _schema(("InvoiceNo", StringType()), ("StockCode", StringType()),
                   ("Description", StringType()), ("Quantity", IntegerType()),
                   ("InvoiceDate", StringType()), ("UnitPrice", DoubleType()),
                   ("CustomerID", DoubleType()), ("Country", StringType()))

TRANSPORT_CAPACITIES = _schema(("transport_type", StringType()), ("capacity_class", StringType()),
                               ("comfortable_level", DoubleType()), ("border_level", DoubleType()))

SCENARIOS = _schema(("scenario_id", LongType()), ("description", StringType()))

# The forecast matrix a site-level demand file holds once parsed.
FORECAST = _schema(("site_id_on", LongType()), ("site_id_off", LongType()), ("cnt", DoubleType()))

SCHEMAS: dict[str, StructType] = {
    "trips": TRIPS, "stops": STOPS, "trip_stops": TRIP_STOPS, "services": SERVICES,
    "timetable": TIMETABLE, "fleet": FLEET, "vehicle_capacities": VEHICLE_CAPACITIES,
    "onoff": ONOFF, "arrivals": ARRIVALS, "forecast_lines": FORECAST_LINES,
    "appointments": APPOINTMENTS, "invoices": INVOICES,
    "transport_capacities": TRANSPORT_CAPACITIES, "scenarios": SCENARIOS,
}

# Result tables of a load-model run, as the store keeps them. Moves of a forecast name sites only.
RESULTS: dict[str, StructType] = {
    "trips_occupancy": _schema(
        *((c, LongType()) for c in ("route_id", "trip_id")), ("stop_sequence_on", IntegerType()),
        *((c, LongType()) for c in ("stop_id_on", "site_id_on")), ("stop_sequence_off", IntegerType()),
        *((c, LongType()) for c in ("stop_id_off", "site_id_off")),
        *((c, DoubleType()) for c in ("num_of_trips", "trip_capacity", "trip_in", "trip_out", "trip_volume",
                                      "trip_voc", "stage_capacity", "stage_volume", "stage_voc"))),
    "onoff_no_trips": _schema(
        ("route_id", LongType()), ("trip_id_on", LongType()), ("stop_sequence_on", IntegerType()),
        ("stop_id_on", LongType()), ("trip_id_off", LongType()), ("stop_sequence_off", IntegerType()),
        ("stop_id_off", LongType()), ("site_id_on", LongType()), ("site_id_off", LongType()),
        ("cnt", DoubleType()), ("reason", StringType())),
    "routes_no_schedule": _schema(("route_id", LongType()), ("trip_id", LongType())),
    "info": _schema(("key", StringType()), ("position", IntegerType()), ("value", StringType())),
}
