"""Landing and warehouse schemas for service requests."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

# Portal columns in source order, as (landing name, warehouse name, warehouse type).
COLUMNS = (
    ("unique_key", "chave_unica", "bigint"),
    ("created_date", "data_criacao", "timestamp"),
    ("closed_date", "data_fechamento", "timestamp"),
    ("agency", "agencia", "string"),
    ("agency_name", "nome_agencia", "string"),
    ("complaint_type", "tipo_reclamacao", "string"),
    ("descriptor", "descricao", "string"),
    ("location_type", "tipo_local", "string"),
    ("incident_zip", "cep_incidente", "string"),
    ("incident_address", "endereco_incidente", "string"),
    ("street_name", "nome_rua", "string"),
    ("cross_street_1", "rua_cruzamento_1", "string"),
    ("cross_street_2", "rua_cruzamento_2", "string"),
    ("intersection_street_1", "intersecao_rua_1", "string"),
    ("intersection_street_2", "intersecao_rua_2", "string"),
    ("address_type", "tipo_endereco", "string"),
    ("city", "cidade", "string"),
    ("landmark", "ponto_referencia", "string"),
    ("facility_type", "tipo_instalacao", "string"),
    ("status", "status", "string"),
    ("due_date", "data_vencimento", "timestamp"),
    ("resolution_description", "descricao_resolucao", "string"),
    ("resolution_action_updated_date", "data_atualizacao_resolucao", "timestamp"),
    ("community_board", "conselho_comunitario", "string"),
    ("bbl", "bbl", "bigint"),
    ("borough", "bairro", "string"),
    ("x_coordinate_state_plane", "coordenada_x_estado", "bigint"),
    ("y_coordinate_state_plane", "coordenada_y_estado", "bigint"),
    ("open_data_channel_type", "tipo_canal_abertura", "string"),
    ("park_facility_name", "nome_instalacao_parque", "string"),
    ("park_borough", "bairro_parque", "string"),
    ("vehicle_type", "tipo_veiculo", "string"),
    ("taxi_company_borough", "bairro_empresa_taxi", "string"),
    ("taxi_pick_up_location", "local_retirada_taxi", "string"),
    ("bridge_highway_name", "nome_ponte_rodovia", "string"),
    ("bridge_highway_direction", "direcao_ponte_rodovia", "string"),
    ("road_ramp", "rampa_rodovia", "string"),
    ("bridge_highway_segment", "segmento_ponte_rodovia", "string"),
    ("latitude", "latitude", "double"),
    ("longitude", "longitude", "double"),
    ("location", "localizacao", "string"),
)

LANDING_COLUMNS = tuple(landing_name for landing_name, _, _ in COLUMNS)
LANDING_SCHEMA = StructType(
    [StructField(name, StringType()) for name in LANDING_COLUMNS]
)
WAREHOUSE_NAMES = {
    landing_name: warehouse_name for landing_name, warehouse_name, _ in COLUMNS
}
TYPED_COLUMNS = {
    landing_name: dtype for landing_name, _, dtype in COLUMNS if dtype != "string"
}

KEY = "chave_unica"

# String columns with dedicated cleaning rules; the rest are only null-filled and title-cased.
_COLUMNS_WITH_RULES = (
    "agencia",
    "tipo_reclamacao",
    "cep_incidente",
    "bairro",
    "tipo_canal_abertura",
)
FREE_TEXT_COLUMNS = ("status",) + tuple(
    warehouse_name
    for _, warehouse_name, dtype in COLUMNS
    if dtype == "string"
    and warehouse_name != "status"
    and warehouse_name not in _COLUMNS_WITH_RULES
)


def require_columns(df: DataFrame, required_columns: Iterable[str]) -> None:
    """Fail fast with a ValueError listing all required columns missing from `df`."""
    present = set(df.columns)
    missing = [name for name in required_columns if name not in present]
    if missing:
        raise ValueError(f"input lacks the columns: {', '.join(missing)}")
