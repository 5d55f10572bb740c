"""Built-in keyword lists for Korean cosmetics boards, used when no keyword tables are available."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from buzzledger.profiles import NEGATIVE, POSITIVE, SNAPSHOT
from buzzledger.sources import schemas

# Aliases by brand. The order sets both match priority and report section order.
BRAND_ALIASES = {
    "로라메르시에": ("로라 메르시에", "로라메르시에", "로라"),
    "베어미네랄": ("베어미네랄", "베어 미네랄"),
    "아워글래스": ("아워 글래스", "아워", "아워 글라스", "아워글래스", "아워글라스"),
    "돌체앤가바나": ("돌체", "돌체앤가바나"),
    "나스": ("나스",),
    "맥": ("맥", "MAC"),
    "바비브라운": ("바비 브라운", "바비", "보비 브라운", "바비브라운"),
    "메이크업포에버": ("메이크업 포에버", "메포", "메컵포에버"),
    "베네피트": ("베네피트",),
    "아르마니": ("아르마니", "알마니"),
    "지방시": ("지방시",),
    "샬롯틸버리": ("샬롯 틸버리", "샬롯"),
    "프라다뷰티": ("프라다",),
    "입생로랑": ("생로랑", "입생"),
    "샤넬": ("샤넬",),
    "디올": ("디올",),
}
# Aliases excluded from the snapshot profile.
SNAPSHOT_EXCLUDED_ALIASES = ("아워글래스", "아워글라스", "바비브라운", "메컵포에버")

# Keywords by sentiment. Positive comes first, so it takes priority when a title matches both.
SENTIMENT_TERMS = {
    POSITIVE: """
        추천 최고 좋다 만족 예쁨 대박 존예 꿀템 인생템 가성비 갓성비 짱좋다 짱짱 최애 찐 감동 개이쁨
        예뻐 넘좋다 맘에듦 강추 완전좋음 만족도최고 신세계 갓템 대존예 취저 이쁨 핵좋음 완전예쁨 역대급 레전드
        인생아이템 넘예 인정템 신박하다 기대이상 핵만족 예쁨주의 취향저격 감다살
    """.split(),
    NEGATIVE: """
        별로 실망 최악 후회 불만 비추 헐 노답 구림 별로였음 별로다 망함 최악임 다신안삼 돈아깝 별점1
        후회됨 진심별로 실패 별루 비추천 쓰레기 헛돈 돈버림 구매후회 완전별로 진심실망 비싸기만함 감다뒤
    """.split(),
}


def build_brand_rules(spark: SparkSession, alias_profile: str) -> DataFrame:
    rules = _build_keyword_rules(spark, BRAND_ALIASES)
    return (
        rules.filter(~rules.keyword.isin(*SNAPSHOT_EXCLUDED_ALIASES))
        if alias_profile == SNAPSHOT.aliases
        else rules
    )


def build_sentiment_rules(spark: SparkSession) -> DataFrame:
    return _build_keyword_rules(spark, SENTIMENT_TERMS)


def brand_display(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        [(brand, rank) for rank, brand in enumerate(BRAND_ALIASES, 1)],
        schemas.BRAND_DISPLAY,
    )


def _build_keyword_rules(
    spark: SparkSession, keywords: Mapping[str, Sequence[str]]
) -> DataFrame:
    rules = [
        (priority, label, keyword)
        for priority, label in enumerate(keywords, 1)
        for keyword in keywords[label]
    ]
    return spark.createDataFrame(rules, schemas.KEYWORD_RULES)
