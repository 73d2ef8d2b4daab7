"""Settings that the library gives a session."""

from snapmart.plans import players
from snapmart.session import METHOD_LIMIT_CONF


def test_wide_cleaning_is_split_into_methods_that_java_compiles(spark, data_root):
    fresh, own = spark.newSession(), spark.newSession()
    own.conf.set(METHOD_LIMIT_CONF, "65535")
    for session in (fresh, own):
        players.clean_table(session, f"{data_root}/odd")
    assert int(fresh.conf.get(METHOD_LIMIT_CONF)) <= 8000
    assert own.conf.get(METHOD_LIMIT_CONF) == "65535"
