"""The text of a substation report, line by line."""

import json
from pathlib import Path

from heatnet import jobs
from heatnet.plans.reports import substation_report, substation_rows
from tests.helpers import made_tables


def test_report_has_rows_totals_and_sorted_histograms(spark):
    # ERP rows and the posted list are made up for this test.
    erp = [
        dict(sap_id="ABCDE-1", sap_indirizzo="Via B", sap_vol=12500000.0, sap_cod_utz="T2"),
        dict(sap_id="ABCDE-1", sap_indirizzo="Via A", sap_vol=0.5, sap_cod_utz="T1", sap_cod_ucr="3"),
    ]
    listed = json.dumps([{"id": "sottostazione utenza.7", "codice_sap": "ABCDE-1"}])
    tables = made_tables(spark, erp_service_records=erp, export_requests=[dict(export_id=1, operation=3, payload=listed)])
    got = substation_report(tables.export_requests, substation_rows(tables.export_requests, tables)).orderBy("line_no").collect()
    assert [r["line_no"] for r in got] == list(range(1, len(got) + 1))
    assert [r["line"] for r in got] == [
        "ZONA;NUMERO_SOTTOST;INDIRIZZO;COUTENZA;POTENZA_IMPEGNATA;VOLUMETRIA;"
        "TIPOLOGIA_UTENZA;TIPOLOGIA_FORNITURA;TIPO_CESPITE;SEDE_TECNICA;SENSIBILITA",
        "ABCDE;;Via A;;;0.5;T1;;;ABCDE-1;LIV.3",
        "ABCDE;;Via B;;;12500000;T2;;;ABCDE-1;LIV.3",
        "", "", "NUMERO SOTTOSTAZIONI;1", "VOLUMETRIA TOTALE;12500000.5",
        "", "TIPOLOGIA;;", "T1;1", "T2;1",
        "", "UTILIZZO;;",
        "", "UTENZE SENSIBILI;;", "LIV.3;1",
    ]


def test_lengths_of_reports_are_those_of_their_files(spark, small_dir, tmp_path):
    folder = jobs.run_export_reports(spark, small_dir, str(tmp_path))
    found = {(r.report, r.export_id): r.lines for r in spark.read.parquet(f"{folder}/reports").collect()}
    files = {
        (kind, int(path.parent.name.split("=")[1])): path.read_bytes().count(b"\r\n")
        for kind in ("substations", "components", "raw") for path in Path(folder, kind).glob("export_id=*/*.txt")
    }
    assert found == files != {}
