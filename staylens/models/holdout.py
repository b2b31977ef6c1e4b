"""Train/test split shared by all supervised models."""

# Hold out 20% of ids. The rule is deterministic, so a row stays in the same split across runs.
IS_HELD_OUT = "id % 5 = 0"


def train_test_split_sql(has_target: str, otherwise: str) -> str:
    """Return SQL for ``split``: ``train`` or ``test`` if the target is known, else ``otherwise``."""
    return (
        f"CASE WHEN ({has_target}) IS NOT TRUE THEN '{otherwise}' "
        f"WHEN {IS_HELD_OUT} THEN 'test' ELSE 'train' END AS split"
    )
