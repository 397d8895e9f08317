"""Small raw tables covering many edge cases.

All data is synthetic, including the prompts, the model replies and the deliberately corrupted
files and archives.
"""

from __future__ import annotations

import io
import json
import zipfile
from datetime import date, timedelta
from random import Random

from floodpulse.settings import PRIMARY_CARE_MARKERS as MARKERS
from tests.support import START, numbered

NO_BREAK = "\N{NO-BREAK SPACE}"
WIDE = "\N{IDEOGRAPHIC SPACE}"

FACILITY_IDS = [
    *(f"{number:07d}" for number in range(1, 13)),
    "1",
    " 2 ",
    f"{NO_BREAK}3\t",
    "12345678",
    "9999999",
    "130260",
    "",
    WIDE,
    None,
]
MUNICIPALITY_CODES = [
    "130260",
    "130260",
    "130100",
    f" 130200{WIDE}",
    "130300",
    "139999",
    "150140",
    "1",
    None,
]
DIAGNOSES = [
    "J18",
    "J18",
    "J18",
    "j45 ",
    "J450",
    "A09",
    "a09",
    "A083",
    "A010",
    "B509",
    "A27",
    "A00.9",
    "Z00",
    "N99",
    "R99",
    "",
    " ",
    None,
]
QUANTITIES = [
    "1",
    "7",
    "40",
    "120",
    "900",
    " 15 ",
    "+3",
    "-60",
    "2.5",
    ".5",
    "4.",
    "1e2",
    "0",
    "1,5",
    "1d",
    "NaN",
    "Infinity",
    "1e999",
    "0x10",
    "\N{FULLWIDTH DIGIT ONE}",
    "",
    None,
]

ANSWER = {
    "analise_situacional": "Rio baixo.\nFalta água 🌊 {sic}",
    "recomendacoes_prioritarias": ["Repor filtros.", "", "Repor filtros."],
    "nivel_alerta": "Médio",
    "estrategia_logistica": "Remoção",
}


def make_reply_texts() -> list[str | None]:
    """Return valid and malformed replies covering every case the parser must distinguish."""
    valid = json.dumps(ANSWER, ensure_ascii=False)
    overrides = [
        {"nivel_alerta": "Alto"},
        {"nivel_alerta": "Baixo"},
        {"nivel_alerta": "alto "},
        {"nivel_alerta": 3},
        {"nivel_alerta": ["Alto"]},
        {"estrategia_logistica": None},
        {"analise_situacional": ""},
        {"analise_situacional": {"texto": "x"}},
        {"analise_situacional": True},
        {"recomendacoes_prioritarias": '["a"]'},
        {"recomendacoes_prioritarias": ["a", None, 2, ["b"], "c"]},
        {"recomendacoes_prioritarias": []},
        {"extra": {"valor": 1.50}},
    ]
    return [
        *(json.dumps(ANSWER | override, indent=2) for override in overrides),
        valid,
        f"```json\n{valid}\n```",
        f"{WIDE}```{NO_BREAK}{valid}{WIDE}```\n",
        f"```json{valid}",
        f"{valid}```",
        f"```JSON\n{valid}\n```",
        f"Segue:\n{valid}\nObrigado.",
        f"````{valid}````",
        f"{valid} {valid}",
        f"{valid},{valid}",
        f"{valid}]{valid}",
        valid[:-1],
        valid[:-1] + ",}",
        valid.replace('"', "'"),
        f"[{valid}]",
        '{"Nivel_Alerta": "Alto"}',
        '{"a": NaN}',
        '{"a": 01}',
        '{"a": "linha\nsolta"}',
        '{"a": 1 /* nota */}',
        "{}",
        "[1]",
        "42",
        "null",
        '"Alto"',
        '1,"2"]',
        "1 2",
        "} sem dados {",
        "```",
        "``````",
        "```json```",
        "",
        " ",
        None,
    ]


def make_prompt_texts() -> list[str]:
    """Return valid and malformed prompt lines covering every case the reader must distinguish."""
    meta = {
        "cnes": " 1",
        "municipality": "Capital",
        "competence": "2025-03",
        "is_fluvial": True,
    }
    records = [
        *(
            {"id": f"p{n % 9}", "meta": meta, "prompt": "Olá 🌊" + "!" * n}
            for n in range(14)
        ),
        {"prompt": "sem id"},
        {"id": 7, "prompt": " "},
        {"id": "p1", "prompt": ""},
        {"id": "p2", "prompt": None},
        {"id": "p3", "prompt": 5},
        {"id": "", "prompt": "x"},
        {},
        {"id": "q", "meta": None, "prompt": "x"},
        {"id": "r", "meta": [1], "prompt": "x"},
        {
            "id": "s",
            "meta": {"cnes": 1, "season": "", "is_fluvial": "true"},
            "prompt": "x",
        },
        {"ID": "t", "Prompt": "x"},
    ]
    valid = json.dumps(records[0])
    return [
        *map(json.dumps, records),
        f" {valid}\t",
        valid[:-1],
        valid + valid,
        f"[{valid}]",
        "1",
        "",
    ]


def make_zip_archive(members: dict[str, str]) -> bytes:
    """Build a ZIP archive of Latin-1 encoded text files, preserving member order."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in members.items():
            archive.writestr(name, text.encode("latin-1"))
    return buffer.getvalue()


def make_csv_texts() -> list[str]:
    """Return outpatient CSV contents covering header and row edge cases."""
    unquoted_csv = (
        "CODUNI,PROC_ID,QT_APROV,CMP\r\n1,2,3,4\r\n\r\n1,2\r\n1,2,3,4,5\r\n , ,,\r\n"
    )
    return [
        unquoted_csv,
        unquoted_csv,
        "\N{ZERO WIDTH NO-BREAK SPACE}\n\nPA_QT_APROV,PA_CODUNI,DT_ATEND,PA_PROC_ID\n9,8,7,6",
        'OBS,"CODUNI",PA_CODUNI,PROC_ID,QT_APROV,CMP,OBS,\n"a,b","1""2",3,"",""""," 5 ",x,\n',
        'CODUNI,PROC_ID,QT_APROV,CMP\na"b"c,"a"b,\\,"ç,",\n \n',
        "coduni,PA_PA_CMP,PROC_ID\n1,2,3\n",
        "CODUNI,PROC_ID,QT_APROV,DT_ATEND",
        "\r\n\n",
        "",
    ]


def _make_archive_rows() -> list[dict]:
    diagnoses = "A00 Cólera\r\na00 Outra\r\n\r\nB50\nC1 \x85Texto\rsolto\n"
    procedures = f"{MARKERS[0]}VELHO\n{MARKERS[0]}NOVO\n0000000001OUTRO"
    codes_zip = make_zip_archive(
        {"tb_cid.txt": diagnoses, "tb_procedimento.txt": procedures}
    )
    municipalities = 'DS_NOME;X;CO_MUNICIP\r\n"São ""A""; B";;130260\r\n ;; 13\r\n;;130100\r\nCurta\r\n'
    archives_by_kind = {
        "codes": [
            codes_zip,
            codes_zip,
            codes_zip[:-30],
            b"",
            make_zip_archive({}),
            make_zip_archive({"tb_cid.txt": ""}),
            make_zip_archive(
                {"old_tb_cid.txt": "A00 Rival", "tb_cid.txt": "A00 Exata\n\n"}
            ),
            make_zip_archive(
                {"pasta/TB_CID.TXT": "A00 Primeira", "Tb_Cid.txt": "A00 Segunda"}
            ),
        ],
        "territory": [
            make_zip_archive({"tb_municip.csv": municipalities}),
            make_zip_archive({"TB_MUNICIP.CSV": municipalities}),
            b"PK",
            make_zip_archive({"pasta/tb_municip.csv": municipalities}),
            make_zip_archive({"tb_municip.csv": "CO_MUNICIP\n1"}),
        ],
        "other": [codes_zip],
    }
    pairs = [
        (kind, content)
        for kind, archives in archives_by_kind.items()
        for content in archives
    ]
    return [
        {
            "archive_id": index,
            "archive_kind": kind,
            "zip_bytes": content,
            "release_month": date(2025, 1 + index // 3, 1),
        }
        for index, (kind, content) in enumerate(pairs)
    ]


def _make_lookup_tables() -> dict[str, list[dict]]:
    registry = [
        ("1", "130260", "05", "M", "-3.1", "-60.0"),
        ("0000001", "130100", "05", "E", None, None),
        (" 1", "150140", "05", "D", "1", "1"),
        ("2", " 130260", " 73 ", " M ", "-3,2", "-60"),
        ("3", "130260", "73", "m", "-4", "-61"),
        ("4", "130200", "32", "E", " -3.5", "-6e1"),
        ("5", "130200", None, None, "91", "0"),
        ("6", "130300", "73", "S", "0", "179.9"),
        ("7", "139999", "02", "M", "", ""),
        ("8", "130260", "02", "", "N/A", "-60"),
        ("9", "150140", "05", "M", "-1", "-48"),
        ("10", None, "05", "M", "-1", "-48"),
        ("11", "130400", "05", "M", "-3.5", "-60"),
        ("12", "130260", "05", "M", "0", "-179.9"),
        ("12345678", "130100", "73", "D", "-3.5", "-60"),
        (" ", "130260", "05", "M", "0", "0"),
    ]
    facility_names = [
        ("1", 'Posto "Um", {sede}\\'),
        ("01", "Zeta"),
        ("2", " Barco\r\nDois "),
        ("3", "N/A"),
        ("4", ""),
        ("4", "Quatro 100%"),
        ("5", "Cinco\r"),
        ("6", " "),
        ("7", "Sete"),
        ("8", None),
        ("9", "Nove"),
        ("11", "Onze"),
        ("12", "#Doze\n"),
        ("12345678", "Longo"),
        (None, "Nada"),
    ]
    beds = [
        ("1", "2", "0"),
        ("1", "2", "0"),
        (" 2", "3", "x"),
        ("4", " 1.5", None),
        ("5", "9", "-1"),
        ("6", "4", "1"),
        ("9", "2", "2"),
        ("11", "1", "1"),
        ("12", "1e0", "0"),
        (None, "5", "5"),
    ]
    municipalities = [
        ("130260", "Capital"),
        ("130260", " Alta "),
        ("130100", "Gêmea"),
        (" 130200", "Gêmea"),
        ("130300", "NA"),
        ("130400", " "),
        ("150140", "Vizinha"),
        (None, "Sem"),
        ("139999", None),
        ("1", "Curta"),
    ]
    registry_columns = (
        "cnes",
        "codufmun",
        "tp_unid",
        "tpgestao",
        "latitude",
        "longitude",
    )
    return {
        "facility_registry": [dict(zip(registry_columns, row)) for row in registry],
        "facility_names": [
            dict(zip(("cnes", "fantasia"), row)) for row in facility_names
        ],
        "beds": [dict(zip(("cnes", "qt_exist", "qt_sus"), row)) for row in beds],
        "municipalities": [
            dict(zip(("co_municip", "ds_nome"), row)) for row in municipalities
        ],
        "diagnosis_lines": numbered(
            [
                "j18 Pneumonia",
                "J18 Outra",
                "J45 Asma",
                "J450Asma",
                "A09 Diarréia",
                "A083Asma",
                "A010" + "Tifo".ljust(100) + "resto",
                "Z00",
                "Z00 Tarde",
                "N99 N/A",
                "R99 none",
                "    Sem código",
                "",
            ]
        ),
        "procedure_lines": numbered(
            [
                f"{MARKERS[0]}VELHO",
                f"{MARKERS[0]}ÚLTIMO",
                f"{MARKERS[1]}COMUM",
                f"{MARKERS[2]}COMUM",
                f"{MARKERS[3]}APAGADO",
                MARKERS[3],
                "0000000001OUTRO",
                "",
            ]
        ),
    }


def _make_fact_tables(rng: Random) -> dict[str, list[dict]]:
    def maybe_edge_case(default, *edge_cases):
        return rng.choice(edge_cases) if rng.random() < 0.12 else default

    def sample_facility_id() -> str | None:
        return "0000001" if rng.random() < 1 / 3 else rng.choice(FACILITY_IDS)

    def sample_extract_key(day: date) -> dict:
        extract_date = min(
            day + timedelta(days=rng.choice([-40, 0, 0, 0, 35, 400])), date(2025, 12, 1)
        )
        state = rng.choice(["AM", "AM", "PA"])
        return {"extract_uf": state, "extract_month": extract_date.replace(day=1)}

    def sample_date() -> date:
        return date(2024, 1, 1) + timedelta(days=rng.randrange(730))

    admissions, production = [], []
    for day in (sample_date() for _ in range(900)):
        discharge_date = day + timedelta(days=rng.choice([-2, 0, 1, 3, 12, 70]))
        invalid_dates = (
            "20250230",
            "2025-03-01",
            " 20250301",
            "16771231",
            "99991231",
            "",
            None,
        )
        admissions.append(
            {
                "n_aih": maybe_edge_case(str(rng.randrange(500)), None, "", " 1"),
                "cnes": sample_facility_id(),
                "munic_res": rng.choice(MUNICIPALITY_CODES),
                "diag_princ": rng.choice(DIAGNOSES),
                "dt_inter": maybe_edge_case(f"{day:%Y%m%d}", *invalid_dates),
                "dt_saida": maybe_edge_case(f"{discharge_date:%Y%m%d}", *invalid_dates),
                **sample_extract_key(day),
            }
        )
    admissions.append(
        admissions[0] | {"munic_res": "13", "dt_inter": "16780101", "dt_saida": None}
    )
    edge_case_procedures = (f" {MARKERS[0]}\t", "301010110", None)
    for day in (sample_date() for _ in range(1500)):
        edge_case_periods = (
            f"{day:%Y%m%d}",
            f"{WIDE}{day:%Y%m} ",
            "202513",
            "2025xx",
            "20257",
            "",
            None,
        )
        production.append(
            {
                "coduni": sample_facility_id(),
                "ufmun": rng.choice([*MUNICIPALITY_CODES, " "]),
                "dt_atend": maybe_edge_case(
                    f"{day:%Y%m}", None, None, None, "226201", *edge_case_periods
                ),
                "cmp": rng.choice([f"{day:%Y%m}", *edge_case_periods]),
                "proc_id": maybe_edge_case(
                    rng.choice(MARKERS[:5]), *edge_case_procedures
                ),
                "cidpri": rng.choice(DIAGNOSES),
                "qt_aprov": rng.choice(QUANTITIES),
                "cns_pac": maybe_edge_case(f"c{rng.randrange(150)}", None, ""),
                **sample_extract_key(day),
            }
        )
    return {
        "admissions": admissions + admissions[:60],
        "production": production + production[:90],
    }


def _make_scoring_tables(rng: Random) -> dict[str, list[dict]]:
    def sample_timestamp():
        return START + timedelta(minutes=30 * rng.randrange(8))

    def sample_meta() -> dict | None:
        months = [f"2025-{month:02d}" for month in range(1, 13)]
        meta = {
            "cnes": rng.choice(FACILITY_IDS),
            "municipality": rng.choice(["Capital", "Unknown", None]),
            "competence": rng.choice([*months, "2025-13", "2025-1", "2025-03\n", None]),
            "season": rng.choice(["Cheia", "Vazante", None]),
            "is_fluvial": rng.choice([True, False, None]),
        }
        return meta if rng.random() < 0.9 else None

    prompt_ids = [*(f"p{number}" for number in range(1, 45)), "", None]
    return {
        "prompt_lines": [
            {"line_no": 3 * index, "raw_line": line, "queued_at": sample_timestamp()}
            for index, line in enumerate(make_prompt_texts())
        ],
        "model_replies": [
            {
                "reply_id": index,
                "prompt_id": rng.choice(prompt_ids),
                "meta": sample_meta(),
                "reply": reply,
                "replied_at": sample_timestamp(),
            }
            for index, reply in enumerate(make_reply_texts() * 3)
        ],
    }


def make_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate edge-case rows for every raw table, keyed by table name."""
    rng = Random(seed)
    files = [
        {"file_id": index, "file_name": f"lote{index}.csv", "file_text": text}
        for index, text in enumerate(make_csv_texts())
    ]
    file_tables = {"production_files": files, "lookup_archives": _make_archive_rows()}
    tables = (
        _make_lookup_tables()
        | _make_fact_tables(rng)
        | _make_scoring_tables(rng)
        | file_tables
    )
    pseudonyms = [
        *(f"c{number}" for number in range(150)),
        *["c0"] * 75,
        "",
        WIDE,
        None,
    ]
    patient_links = [
        {"n_aih": row["n_aih"], "cns_pac": rng.choice(pseudonyms)}
        for row in tables["admissions"][::2]
    ]
    return tables | {"admission_patients": patient_links + patient_links[:40]}
