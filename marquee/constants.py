"""Business constants of the scheduling feed."""

# Session statuses of the feed: open for sale, planned, approved.
STATUS_OPEN = "开启"
STATUS_PLANNED = "已计划"
STATUS_APPROVED = "已批准"
ACTIVE_STATUSES = (STATUS_OPEN, STATUS_PLANNED, STATUS_APPROVED)

# The business day starts at 06:00 and ends at 05:59:59 the next morning.
BUSINESS_DAY_CUTOFF_HOURS = 6

# Look-ahead horizons counted from the snapshot's business day.
KPI_HORIZON_DAYS = 21
STATUS_HORIZON_DAYS = 15
PRESALE_LEAD_DAYS = 2
PRESALE_SNAPSHOT_DAYS = 7

# Watch-list compliance band: from 07:00:00 up to, not including, 23:00:00.
BAND_START = "07:00:00"
BAND_END = "23:00:00"

# Relation labels of the price comparison: the chain's own cinema, a competitor.
RELATION_OWN = "直营"
RELATION_COMPETITOR = "竞对"

# Expected screen format for the text in a title's first full-width bracket.
FORMAT_BY_BRACKET = {
    "数字": "数字2D",
    "数字3D": "数字3D",
    "数字IMAX": "IMAX2D",
    "数字IMAX3D": "IMAX3D",
    "CINITY": "CINITY2D,CINITY3D",
    "杜比视界": "杜比视界2D,杜比视界3D",
    "中国巨幕": "中国巨幕2D,中国巨幕3D",
}

# Language tags recognised in a session's tag list.
LANGUAGES = (
    "国语", "英语", "日语", "韩语", "俄语", "法语", "德语", "粤语", "泰语", "西班牙语",
    "印度语", "阿拉伯语", "保加利亚语", "波兰语", "丹麦语", "荷兰语", "罗马尼亚语", "蒙古语",
    "闽南语", "葡萄牙语", "瑞典语", "土耳其语", "维吾尔语", "意大利语", "越南语", "武汉话",
    "四川方言", "河南方言", "湖北方言", "湖南方言", "陕西方言", "泰米尔语",
)

# A report session has exactly this many recognised format and language tags.
EXPECTED_TAG_COUNT = 2

DEFAULT_PAGE_SIZE = 30
