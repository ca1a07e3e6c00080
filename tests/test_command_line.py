"""The command line passes its options on, and writes the same reports as the named jobs."""

import datetime as dt

import pytest
from tokenflow.__main__ import main
from tokenflow.plans import reports


def test_reports_run_up_to_today_for_any_token(spark, monkeypatch):
    calls = []
    monkeypatch.setattr(reports, "run_all_reports", lambda *args: calls.append(args) or {})
    before = dt.datetime.now(dt.timezone.utc).date()
    main(["reports", "--data", "in", "--out", "out", "--token", "ABC", "--quote", "DEF", "--chain", "other"])
    (_, data, out, as_of, params, clean), = calls
    assert (data, out, clean) == ("in", "out", None)
    assert before <= as_of <= dt.datetime.now(dt.timezone.utc).date()
    assert (params.token_symbol, params.weighted_pool_label, params.quote_symbol, params.chain) == ("ABC", "ABC", "DEF", "other")


def test_a_job_without_state_refuses_a_state_folder(capsys):
    with pytest.raises(SystemExit):
        main(["job", "supply_and_holders", "--data", "in", "--out", "out", "--state", "state"])
    assert "keeps no state" in capsys.readouterr().err
