from tallyline import session

STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"


def test_stream_defaults_restore_session_conf_on_exit(spark, monkeypatch):
    monkeypatch.setattr(session, "is_local", lambda _: False)
    original_conf = spark.conf.getAll
    with session.stream_defaults(spark):
        assert "RocksDB" in spark.conf.get(STATE_STORE_PROVIDER_KEY)
    assert spark.conf.getAll == original_conf


def test_stream_defaults_do_not_override_explicit_conf(spark):
    with session.stream_defaults(spark):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "4"
