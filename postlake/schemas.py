"""Explicit schemas for the feeds and zones, so that jobs can skip schema inference."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
FLOAT = FloatType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()
STRINGS = ArrayType(STRING)


def record(**fields: DataType) -> StructType:
    """Build a struct of nullable fields, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def with_field_types(schema: StructType, **fields: DataType) -> StructType:
    """Return ``schema`` with the given field types overridden; new fields are appended."""
    return record(**{**{field.name: field.dataType for field in schema}, **fields})


COUNTERS = dict.fromkeys(
    ("likes", "comments", "followers", "impressions", "reach", "saves"), LONG
)

# Instagram attributes passed through unchanged from the raw zone to the curated zone.
ATTRIBUTES = {
    "cuenta_verificada": BOOLEAN,
    "es_patrocinado": BOOLEAN,
    "tipo_contenido": STRING,
    "ubicacion": STRING,
    "filtro_usado": STRING,
}

# Flags that only some producers send.
OPTIONAL_FLAGS = dict.fromkeys(("is_verified", "is_sponsored"), BOOLEAN)

# Columns retained in the curated zone for reference; no feature depends on them.
DETAILS = {
    "content_raw": STRING,
    "text_length": INT,
    "hashtag_count": INT,
    "mention_count": INT,
    **OPTIONAL_FLAGS,
}

# Source fields, under the names that each network uses.
COMMON_FIELDS = dict.fromkeys(("id", "red_social", "usuario", "timestamp"), STRING)
X_AND_INSTAGRAM_FIELDS = {"hashtags": STRINGS, "menciones": STRINGS, "likes": LONG}
X_FIELDS = {
    **dict.fromkeys(
        ("texto", "display_name", "usuario_original", "idioma", "url_media"), STRING
    ),
    **dict.fromkeys(("retweets", "replies", "views", "seguidores_cuenta"), LONG),
    **dict.fromkeys(("es_retweet", "es_reply", "verificado"), BOOLEAN),
    "coordenadas": record(lat=DOUBLE, lon=DOUBLE),
}
REDDIT_FIELDS = {
    **dict.fromkeys(
        (
            "titulo",
            "body",
            "subreddit",
            "tipo_post",
            "url_externa",
            "url_imagen",
            "flair",
        ),
        STRING,
    ),
    **dict.fromkeys(
        ("upvotes", "downvotes", "score", "num_comentarios", "karma_usuario"), LONG
    ),
    "upvote_ratio": DOUBLE,
    **dict.fromkeys(("nsfw", "spoiler", "editado"), BOOLEAN),
    **dict.fromkeys(("premios", "crosspost_subreddits"), STRINGS),
    "comentarios_top": ArrayType(
        record(usuario=STRING, texto=STRING, karma=LONG, timestamp=STRING)
    ),
}
INSTAGRAM_FIELDS = {
    **dict.fromkeys(
        (
            "caption",
            "nombre_completo",
            "tipo_contenido",
            "ubicacion",
            "stories_link",
            "filtro_usado",
        ),
        STRING,
    ),
    **dict.fromkeys(
        (
            "comentarios",
            "guardados",
            "alcance",
            "impresiones",
            "seguidores",
            "siguiendo",
            "num_imagenes",
        ),
        LONG,
    ),
    **dict.fromkeys(("es_patrocinado", "cuenta_verificada"), BOOLEAN),
    "musica": record(artista=STRING, cancion=STRING, duracion_seg=LONG),
}

RAW = record(
    **COMMON_FIELDS,
    **X_AND_INSTAGRAM_FIELDS,
    **X_FIELDS,
    **REDDIT_FIELDS,
    **INSTAGRAM_FIELDS,
)

RAW_WITH_FLAGS = with_field_types(RAW, **OPTIONAL_FLAGS)

STREAM_RECORDS = record(
    seq_no=LONG, arrived_at=TIMESTAMP, partition_key=STRING, payload=STRING
)

LANDED_FILES = record(file_path=STRING, landed_at=TIMESTAMP, file_text=STRING)

STAGING = record(
    post_id=STRING,
    platform=STRING,
    user_id=STRING,
    display_name=STRING,
    content_raw=STRING,
    content_clean=STRING,
    text_length=INT,
    **COUNTERS,
    hashtags=STRINGS,
    mentions=STRINGS,
    hashtag_count=INT,
    mention_count=INT,
    timestamp=TIMESTAMP,
    **ATTRIBUTES,
    **OPTIONAL_FLAGS,
)

CURATED = record(
    post_id=STRING,
    platform=STRING,
    user_id=STRING,
    display_name=STRING,
    content=STRING,
    **COUNTERS,
    hashtags=STRINGS,
    mentions=STRINGS,
    event_timestamp=TIMESTAMP,
    event_date=DATE,
    ingestion_timestamp=TIMESTAMP,
    detected_language=STRING,
    **ATTRIBUTES,
    **DETAILS,
)

FEATURES = record(
    post_id=STRING,
    platform=STRING,
    detected_language=STRING,
    event_date=DATE,
    hour_of_day=INT,
    user_id=STRING,
    engagement_rate=DOUBLE,
    virality_score=DOUBLE,
    is_trending=BOOLEAN,
    hashtag_count=INT,
    avg_hashtag_rank=DOUBLE,
    best_hashtag_rank=INT,
    total_posts_by_user=INT,
    active_days=INT,
    posting_frequency=FLOAT,
    avg_engagement_per_user=DOUBLE,
    toxicity_score=FLOAT,
    is_toxic=BOOLEAN,
    ingestion_timestamp=TIMESTAMP,
)

# The canonical feed already uses common field names and has its own pipeline with fewer zones.
CANONICAL = record(
    post_id=STRING,
    platform=STRING,
    user_id=STRING,
    content=STRING,
    timestamp=STRING,
    hashtags=STRINGS,
    **COUNTERS,
)

CANONICAL_CURATED = record(
    post_id=STRING,
    platform=STRING,
    user_id=STRING,
    content=STRING,
    content_clean=STRING,
    hashtags=STRINGS,
    **COUNTERS,
    event_timestamp=TIMESTAMP,
    event_date=DATE,
    ingestion_timestamp=TIMESTAMP,
    detected_language=STRING,
)

CANONICAL_FEATURES = with_field_types(
    FEATURES,
    engagement_rate=FLOAT,
    virality_score=FLOAT,
    total_posts_by_user=LONG,
    active_days=LONG,
)

LABELED_TEXTS = record(text_id=LONG, content=STRING, lang=STRING, toxic=BOOLEAN)

LANGUAGE_MARKERS = record(word=STRING, lang=STRING)

OFFENSIVE_TERMS = record(term=STRING)
