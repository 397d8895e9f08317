"""End-to-end tests from raw extracts to audited alerts; each job reads stored upstream output."""

from dataclasses import replace
from datetime import date

from floodpulse.jobs import alerts, ingest, refresh, scoring
from floodpulse.settings import PRIMARY_CARE_MARKERS as MARKERS
from tests.awkward_tables import make_zip_archive
from tests.support import (
    make_admission,
    read_json_lines,
    make_single_facility_lookups,
    procedure,
    rows_of,
)


def test_pipeline_from_landed_extracts_to_alert_feed(spark, raw_folder, settings):
    def load_model(generation):
        # Stub model that returns a high alert level only when the prompt reports a drop.
        def generate_response(prompt: str) -> str:
            level = "Alto" if "QUEDA AMBULATORIAL neste mês" in prompt else "Baixo"
            return f'```json\n{{"nivel_alerta": "{level}"}}\n```'

        return lambda batch: [
            generate_response(messages[0]["content"]) for messages in batch
        ]

    production = [
        procedure(dt_atend="202506", qt_aprov="200"),
        procedure(dt_atend="202507", qt_aprov="20"),
        procedure(dt_atend="202412", extract_month=date(2024, 12, 1)),
    ]
    folder = raw_folder(
        **make_single_facility_lookups(),
        admissions=[make_admission(extract_uf="PA")],
        production=production,
    )
    pipeline_settings = replace(settings, use_landed=True, use_stored=True)
    ingest.select_extracts(spark, folder, pipeline_settings)
    refresh.full_refresh(spark, folder, pipeline_settings)
    scoring.generate_model_advice(spark, folder, pipeline_settings, load_model, limit=1)
    resumed_df = scoring.resume_scoring(spark, folder, pipeline_settings, load_model)

    assert rows_of(resumed_df, "line_no", "origin") == [(1, "stored"), (2, "scored")]
    feed_df = alerts.alert_feed(spark, folder, pipeline_settings)
    assert rows_of(feed_df, "season", "municipality", "month_label", "level_class") == [
        ("Cheia", "Capital", "Jun / 2025", "Baixo"),
        ("Vazante", "Capital", "Jul / 2025", "Alto"),
    ]
    audit_df = alerts.escalation_audit(spark, folder, pipeline_settings)
    assert rows_of(audit_df, "competence", "verdict") == [
        ("2025-06", "not_required"),
        ("2025-07", "escalated"),
    ]


def test_pipeline_from_zip_and_csv_files_to_prompts(spark, settings, tmp_path):
    archive_path = (
        "lookup_archives/archive_kind={}/release_month=2025-01-01/{}.zip".format
    )
    code_files = {
        "TB_CID.TXT": "A00 Cólera",
        "tb_procedimento.txt": f"{MARKERS[1]}PRESSÃO",
    }
    files = {
        archive_path("codes", "codes"): make_zip_archive(code_files),
        # Intentionally malformed, as is the outpatient file with missing columns below.
        archive_path("codes", "cut off"): b"PK",
        archive_path("territory", "towns"): make_zip_archive(
            {"tb_municip.csv": "CO_MUNICIP;DS_NOME\n130260;Sé"}
        ),
        "production_files/a.csv": f"PA_CODUNI,PA_PROC_ID,QT_APROV,CMP\n1,{MARKERS[1]},12,202507",
        "production_files/b.csv": "CODUNI\n1",
        "admissions.csv": "N_AIH,CNES,MUNIC_RES,DIAG_PRINC,DT_INTER,DT_SAIDA\n1,1,13,a00,20250730,",
        "facility_registry.csv": "CNES,CODUFMUN,TP_UNID,TPGESTAO,COD_CEP\n1,130260,73,M,069",
        "facility_names.csv": "CNES,FANTASIA\n1,Barco",
        "beds.csv": "CNES,QT_EXIST,QT_SUS\n1,1,0",
    }
    for name, content in files.items():
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_bytes(
            content if name.endswith("zip") else content.encode()
        )

    (row,) = refresh.refresh_from_deliveries(
        spark, str(tmp_path / "in"), settings
    ).collect()
    assert (row.no_municipio, row.diagnostico_predominante) == ("Sé", "Cólera")
    assert (row.total_producao_ap, row.procedimento_ap_predominante) == (12, "PRESSÃO")
    (record,) = read_json_lines(f"{settings.output_dir}/final/prompts")
    assert (record["meta"]["competence"], record["prompt"]) == ("2025-07", row.prompt)
    for name in ("code_archives", "production_files"):
        assert (
            spark.read.parquet(f"{settings.output_dir}/set_aside/{name}").count() == 1
        )


def test_latest_archive_updates_lookups_and_preserves_other_entries(spark, raw_folder):
    archive_specs = [
        ("codes", 2, {"tb_cid.txt": "J18 Nova\nJ45"}),
        ("codes", 1, {"tb_cid.txt": "J18 Velha"}),
        ("territory", 2, {"tb_municip.csv": "CO_MUNICIP;DS_NOME\n130260;Zona"}),
        ("territory", 1, {"tb_municip.csv": "CO_MUNICIP;DS_NOME\n130260;Antiga"}),
        ("territory", 3, {"tb_municip.csv": "CO_MUNICIP;DS_NOME\n130260; "}),
    ]
    archives = [
        {
            "archive_id": archive_id,
            "archive_kind": kind,
            "release_month": date(2025, month, 1),
            "zip_bytes": make_zip_archive(members),
        }
        for archive_id, (kind, month, members) in enumerate(archive_specs)
    ]
    folder = raw_folder(
        **make_single_facility_lookups(),
        lookup_archives=archives,
        admissions=[
            make_admission(),
            make_admission(),
            make_admission(diag_princ="J45"),
        ],
        production_files=[
            {"file_text": f"CODUNI,PROC_ID,QT_APROV,CMP\n1,{MARKERS[0]},1,202503"}
        ],
    )
    (row,) = refresh.refresh_from_deliveries(spark, folder).collect()
    assert (row.no_municipio, row.diagnostico_predominante) == ("Zona", "Nova")
    assert row.sinais_fracos == "Emergentes: Asma"
    assert row.procedimento_ap_predominante == "PRE-NATAL"
