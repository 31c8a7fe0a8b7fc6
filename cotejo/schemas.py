"""Input table schemas, and the keys, columns and constants of the daily fund report."""

REPORT_NUMBER = 523
REPORT_KIND = 77

# Reserved fund code for an institution's own line; it does not identify a fund.
OWN_LINE = 1

AMOUNT_TYPE = "decimal(28,6)"
TOTAL_TYPE = "decimal(38,6)"

# Counts are compared per cut-off date and fund; individual rows are identified by IDENTITY_KEY.
COUNT_KEY = ("fecha_corte", "codigo_neg")
INSTITUTION_KEY = ("tipo_entidad", "codigo_entidad")
IDENTITY_KEY = (*COUNT_KEY, *INSTITUTION_KEY, "tipo_participa")
SHARE_CLASS_KEY = ("codigo_neg", "tipo_participa")

# The attributes of a filed line, ordered by attribute number (1 to 18): five codes, then the measures.
LINE_CODES = ("tipo_neg", "sbtipo_neg", "codigo_neg", "princ_compar", "tipo_participa")
MEASURES = (
    "rend_abon",
    "precio_cierre",
    "num_unid_d_anterior",
    "vlr_unid",
    "aporte",
    "retiro",
    "anulac",
    "vlr_fondo",
    "num_inver",
    "rent_dia",
    "rent_mes",
    "rent_sem",
    "rent_anual",
)
ATTRIBUTES = {
    name: number for number, name in enumerate((*LINE_CODES, *MEASURES), start=1)
}

# Cash flow measures: yields, contributions, withdrawals and cancellations.
FLOWS = ("rend_abon", "aporte", "retiro", "anulac")

# Measures that are also published on the portal.
PUBLISHED_MEASURES = ("vlr_unid", "vlr_fondo", "num_inver")

# Portal record fields, which arrive as strings, and their target types.
PORTAL_FIELDS = {
    "fecha_corte": "date",
    "tipo_entidad": "int",
    "nombre_tipo_entidad": "string",
    "codigo_entidad": "int",
    "nombre_entidad": "string",
    "tipo_negocio": "int",
    "nombre_tipo_patrimonio": "string",
    "subtipo_negocio": "int",
    "nombre_subtipo_patrimonio": "string",
    "codigo_negocio": "bigint",
    "nombre_patrimonio": "string",
    "principal_compartimento": "int",
    "tipo_participacion": "int",
    "valor_unidad": AMOUNT_TYPE,
    "valor_fondo": AMOUNT_TYPE,
    "numero_inversionistas": AMOUNT_TYPE,
}
PORTAL_TEXT_SCHEMA = ", ".join(f"{name} string" for name in PORTAL_FIELDS)
PORTAL_TYPED_SCHEMA = ", ".join(
    f"{name} {dtype}" for name, dtype in PORTAL_FIELDS.items()
)
PORTAL_IDENTITY_KEY = (
    "fecha_corte",
    "codigo_negocio",
    *INSTITUTION_KEY,
    "tipo_participacion",
)

# Maps portal field names to warehouse report column names where they differ.
REPORT_NAMES = {
    "tipo_negocio": "tipo_patrimonio",
    "subtipo_negocio": "subtipo_patrimonio",
    "codigo_negocio": "codigo_neg",
    "principal_compartimento": "princ_compar",
    "tipo_participacion": "tipo_participa",
    "valor_unidad": "vlr_unid",
    "valor_fondo": "vlr_fondo",
    "numero_inversionistas": "num_inver",
}

TABLE_SCHEMAS = {
    "insumo_entidad": f"inm_id bigint, tie_id bigint, ent_id bigint, valor {AMOUNT_TYPE}, cargado_en timestamp_ntz",
    "insumos": "inm_id bigint, tipo_informe int, nivel1 int, nivel2 int, nivel4 bigint",
    "tiempo": "tie_id bigint, fecha date, anno int, nombre_mes string",
    "entidades": (
        "ent_id bigint, tipo_entidad int, nombre_tipo_entidad string, codigo_entidad int, nombre_entidad string"
    ),
    "patrimonios_autonomos": (
        "tipo_entidad int, codigo_entidad int, subtipo_patrimonio int, codigo_patrimonio bigint, "
        "nombre_tipo_patrimonio string, estado int, cerrado int, fecha_hasta_trans date"
    ),
    "registros_api": f"registro_id bigint, {PORTAL_TEXT_SCHEMA}, publicado_en timestamp_ntz",
    "paginas_api": (
        "pagina_id bigint, consulta_id bigint, fecha_inicio date, fecha_fin date, desplazamiento bigint, "
        "estado_http int, cuerpo string, recibido_en timestamp_ntz"
    ),
    "festivos": "fecha date, celebracion string",
    "plazos": "plazo_id bigint, ent_id bigint, fecha date, dias int, fecha_cierre date, plazo_previo_id bigint",
    "resumenes": "archivo_id bigint, ruta string, contenido string, escrito_en timestamp_ntz",
}
