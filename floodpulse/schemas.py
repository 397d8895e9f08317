"""Schemas of the raw inputs and of the tables exported as text files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VariantType,
)

TEXT = StringType()
COUNT = LongType()
NUMBER = DoubleType()
FLAG = BooleanType()


def _build_schema(*text_columns: str, **typed_columns: DataType) -> StructType:
    columns = dict.fromkeys(text_columns, TEXT) | typed_columns
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


@dataclass(frozen=True)
class RawTableSpec:
    """Schema and column requirements of a raw input. Missing optional columns are read as null.

    Attributes:
        optional: Columns that the input may omit.
        one_of: Columns of which at least one must be present.
    """

    schema: StructType
    optional: tuple[str, ...] = ()
    one_of: tuple[str, ...] = ()

    @property
    def required(self) -> list[str]:
        """Columns that must always be present."""
        return [
            name
            for name in self.schema.names
            if name not in self.optional + self.one_of
        ]


# Location and period metadata shared by a prompt and its reply.
META = _build_schema("cnes", "municipality", "competence", "season", is_fluvial=FLAG)

# Columns that identify the monthly extract a fact row came from.
EXTRACT_KEY = ("extract_uf", "extract_month")

# Fields of an outpatient record, as named in the source files.
PRODUCTION_FIELDS = (
    "coduni",
    "ufmun",
    "dt_atend",
    "cmp",
    "proc_id",
    "cidpri",
    "qt_aprov",
    "vl_aprov",
)

_ADMISSION_FIELDS = ("n_aih", "cnes", "munic_res", "diag_princ", "dt_inter", "dt_saida")
_OPTIONAL_PRODUCTION_FIELDS = ("ufmun", "cidpri", "vl_aprov", "cns_pac")

RAW_TABLES = {
    "admissions": RawTableSpec(
        _build_schema(*_ADMISSION_FIELDS, "extract_uf", extract_month=DateType()),
        optional=EXTRACT_KEY,
    ),
    "production": RawTableSpec(
        _build_schema(
            *PRODUCTION_FIELDS, "cns_pac", "extract_uf", extract_month=DateType()
        ),
        optional=(*_OPTIONAL_PRODUCTION_FIELDS, *EXTRACT_KEY),
        one_of=("dt_atend", "cmp"),
    ),
    "admission_patients": RawTableSpec(_build_schema("n_aih", "cns_pac")),
    "correction_files": RawTableSpec(
        _build_schema(
            correction_id=COUNT,
            extract_group=TEXT,
            extract_uf=TEXT,
            extract_month=DateType(),
            revision=COUNT,
        )
    ),
    "corrected_admissions": RawTableSpec(
        _build_schema(*_ADMISSION_FIELDS, correction_id=COUNT)
    ),
    "corrected_production": RawTableSpec(
        _build_schema(*PRODUCTION_FIELDS, "cns_pac", correction_id=COUNT),
        optional=_OPTIONAL_PRODUCTION_FIELDS,
        one_of=("dt_atend", "cmp"),
    ),
    "facility_registry": RawTableSpec(
        _build_schema(
            "cnes",
            "codufmun",
            "tp_unid",
            "tpgestao",
            "cod_cep",
            "latitude",
            "longitude",
        ),
        optional=("latitude", "longitude"),
    ),
    "facility_names": RawTableSpec(_build_schema("cnes", "fantasia")),
    "beds": RawTableSpec(
        _build_schema("cnes", "codleito", "qt_exist", "qt_sus"), optional=("codleito",)
    ),
    "municipalities": RawTableSpec(_build_schema("co_municip", "ds_nome")),
    "diagnosis_lines": RawTableSpec(_build_schema(line_no=COUNT, raw_line=TEXT)),
    "procedure_lines": RawTableSpec(_build_schema(line_no=COUNT, raw_line=TEXT)),
    "production_files": RawTableSpec(
        _build_schema(file_id=COUNT, file_name=TEXT, file_text=TEXT)
    ),
    "lookup_archives": RawTableSpec(
        _build_schema(
            archive_id=COUNT,
            archive_kind=TEXT,
            release_month=DateType(),
            zip_bytes=BinaryType(),
        ),
        optional=("release_month",),
    ),
    "prompt_lines": RawTableSpec(
        _build_schema(line_no=COUNT, raw_line=TEXT, queued_at=TimestampType()),
        optional=("queued_at",),
    ),
    "model_replies": RawTableSpec(
        _build_schema(
            reply_id=COUNT,
            prompt_id=TEXT,
            meta=META,
            reply=TEXT,
            replied_at=TimestampType(),
        )
    ),
}

PRODUCTION_FACT = _build_schema(
    "cnes",
    "ufmun",
    "dt_atend",
    "cmp",
    "proc_id",
    "no_procedimento",
    "cidpri",
    "qt_aprov",
    "vl_aprov",
    "estacao_amazonica",
    "competencia",
    extract_month=DateType(),
)

MONITORING = _build_schema(
    competencia=TEXT,
    estacao_amazonica=TEXT,
    no_municipio=TEXT,
    no_estabelecimento=TEXT,
    total_internacoes=COUNT,
    diagnostico_predominante=TEXT,
    sinais_fracos=TEXT,
    internacoes_hidricas=COUNT,
    doenca_hidrica_predominante=TEXT,
    total_producao_ap=NUMBER,
    procedimento_ap_predominante=TEXT,
    status_pressao=TEXT,
    is_ubs_fluvial=FLAG,
    capacidade_real_sus=NUMBER,
    cnes=TEXT,
    permanencia_media=NUMBER,
    codufmun=TEXT,
    tp_unid=TEXT,
    tpgestao=TEXT,
    cod_cep=TEXT,
    latitude=TEXT,
    longitude=TEXT,
    qt_exist=NUMBER,
    qt_sus=NUMBER,
    taxa_ocupacao_estimada=NUMBER,
)

PROMPT_CONFIG = _build_schema(
    model=TEXT, temperature=NUMBER, max_output_tokens=IntegerType()
)
RESULT_RECORD = _build_schema(
    id=TEXT, meta=META, response=VariantType(), response_raw=TEXT
)
