"""The command line writes the report and loads a warehouse."""

from __future__ import annotations

from brisa.__main__ import main
from brisa.sinks.warehouse import Warehouse


def test_report_and_load_commands(spark, sf001, tmp_path, capsys):
    out = tmp_path / "report.html"
    assert main(["report", "--root", sf001, "--report-date", "2024-03-05", "--html", str(out)]) == 0
    text = out.read_text(encoding="utf-8")
    assert text.startswith('<table border="1">') and text.endswith("</table>")
    wh = str(tmp_path / "wh")
    assert main(["load", "--root", sf001, "--warehouse", wh, "--table", "aq_measurements", "--mode", "replace"]) == 0
    assert "rows published" in capsys.readouterr().out
    assert Warehouse(spark, wh).read("aq_measurements").count() > 0


def test_scheduled_runs_share_a_warehouse(spark, sf001, tmp_path, capsys):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    arguments = ["--root", sf001, "--warehouse", wh.root, "--report-date", "2024-03-20"]
    stored = []
    for _ in range(2):
        assert main(["run", *arguments]) == 0
        stored.append([sorted(map(repr, wh.read(name).collect())) for name in ("locations", "aq_measurements")])
    assert stored[0] == stored[1] and all(stored[0])
    capsys.readouterr()
    assert main(["report", *arguments]) == 0
    assert len(capsys.readouterr().out.splitlines()) > 5
