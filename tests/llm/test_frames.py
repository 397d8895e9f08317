from floodpulse.llm.frames import sample_by_key_hash
from tests.support import make_df, rows_of


def test_duplicate_keys_do_not_change_sampled_keys(spark):
    def sample_keys(keys: list[int]) -> set[int]:
        df = make_df(spark, "key long", [(key,) for key in keys])
        return {key for (key,) in rows_of(sample_by_key_hash(df, "key", 10))}

    sampled_keys = sample_keys([*range(100)])
    assert len(sampled_keys) == 10
    assert sample_keys([*range(100), *sorted(sampled_keys)[:2] * 25]) == sampled_keys
