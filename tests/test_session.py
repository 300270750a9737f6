from orderscope.session import RECOMMENDED_CONF, apply_recommended_conf, shuffle_partitions_for


def test_shuffle_partitions_scale_with_input():
    assert shuffle_partitions_for(10**6) == 200
    assert shuffle_partitions_for(1024**4) == 4096
    assert shuffle_partitions_for(100 * 1024**4) == 100_000


def test_recommended_conf_applies(spark):
    keys = [*RECOMMENDED_CONF, "spark.sql.shuffle.partitions",
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum"]
    before = {k: spark.conf.get(k, None) for k in keys}
    try:
        apply_recommended_conf(spark, input_bytes=512 * 1024**3)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "2048"
        for key, value in RECOMMENDED_CONF.items():
            assert spark.conf.get(key) == value
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
