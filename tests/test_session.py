"""The shared checkpoint folder comes from the session's setting."""

from tripyard import session


def test_checkpoint_root_reads_the_setting(spark):
    configured = spark.sparkContext.getConf().get(session.CHECKPOINT_KEY, None)
    root = session.checkpoint_root(spark)
    if configured:
        assert root == configured.rstrip("/")
    assert spark.sparkContext.getCheckpointDir() is not None
    assert session.checkpoint_root(spark) == root


def test_scratch_paths_are_fresh_and_under_the_root(spark):
    root = session.checkpoint_root(spark)
    a, b = session.scratch_path(spark, "x"), session.scratch_path(spark, "x")
    assert a != b and a.startswith(root + "/tripyard/x-")


def test_cluster_without_a_shared_folder_is_refused():
    import pytest

    class Context:
        """Stands in for a cluster's session: a remote master and no settings."""
        master = "spark://host:7077"
        sparkContext = conf = property(lambda self: self)
        getConf = lambda self: self
        get = lambda self, key, default=None: default
        getCheckpointDir = lambda self: None

    with pytest.raises(ValueError, match=session.CHECKPOINT_KEY):
        session.checkpoint_root(Context())
