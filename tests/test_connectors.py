"""Options that the Kafka and database connectors get; neither is started here."""

from __future__ import annotations

from types import SimpleNamespace

from ridelake.sources import jdbc


class Connector:
    """Stands for a reader or writer and records what it is told."""

    def __init__(self):
        self.told = {}

    def format(self, name):
        self.told["format"] = name
        return self

    def option(self, key, value):
        self.told[key] = value
        return self

    def options(self, **values):
        self.told.update(values)
        return self

    def mode(self, name):
        self.told["mode"] = name
        return self

    def load(self):
        return self.told

    def save(self):
        self.told["saved"] = True


# Made-up connection details.
LOGIN = jdbc.jdbc_options("jdbc:postgresql://db/trips", "reader", "example", "org.postgresql.Driver")


def test_table_is_read_in_ranges():
    told = jdbc.read_jdbc_table(SimpleNamespace(read=Connector()), LOGIN, "trips", "id", 1, 1000, 8)
    assert told.items() >= LOGIN.items()
    assert told["dbtable"] == "trips" and told["format"] == "jdbc"
    assert [told[k] for k in ("partitionColumn", "lowerBound", "upperBound", "numPartitions")] == ["id", "1", "1000", "8"]


def test_database_runs_the_query():
    told = jdbc.read_jdbc_query(SimpleNamespace(read=Connector()), LOGIN, "SELECT 1")
    assert told["query"] == "SELECT 1" and "dbtable" not in told


def test_stream_sink_appends():
    writer = Connector()
    jdbc.jdbc_sink(LOGIN, "invalid_trips")(SimpleNamespace(write=writer), 7)
    assert (writer.told["dbtable"], writer.told["mode"], writer.told["saved"]) == ("invalid_trips", "append", True)
