import pytest

from footfall.storage import scratch


@pytest.fixture
def stored_plans(monkeypatch, capsys):
    """Capture the physical plan of every intermediate table written during the test."""
    plans, original_write = [], scratch.write_and_read

    def explain_and_write(df, *args):
        df.explain()
        plans.append(capsys.readouterr().out)
        return original_write(df, *args)

    monkeypatch.setattr(scratch, "write_and_read", explain_and_write)
    return plans
