"""Domain vocabularies: keyword stems, region names and maps, rating scales.

Every operator takes its vocabulary as an argument and defaults to the values
below, so the same operators work for other markets or languages. The lists are
data; where order matters it is noted.
"""

from __future__ import annotations

# Stems whose presence marks a deal as construction work (matched as lower-case
# substrings of the category, or of customer + provider names).
CONSTRUCTION_STEMS: tuple[str, ...] = (
    "qurilish", "строительств", "ta'mir", "tamir", "ta'mirlash", "ремонт",
    "школ", "дорог", "больниц", "мост", "ирригаци",
    "бино", "здани", "сооружени", "подстанци",
    "канализаци", "водоснабж", "газоснабж", "теплоснабж",
    "тепловых сет", "котельн", "насос",
    "электромонтаж", "монтаж", "демонтаж",
    "кровл", "фасад", "отделк", "бетон", "асфальт",
    "перекладк", "благоустройств", "трансформатор",
    "o'rnatish",
)

# Stems that veto a deal whatever else matches (checked in the category only).
NON_CONSTRUCTION_STEMS: tuple[str, ...] = (
    "питан", "овқатлантириш", "catering", "ошхона",
    "сервер", "компьютер", "принтер", "оргтехник", "программ",
    "перевозк", "ташиш", "транспортир",
    "медицин", "фармацевтик", "дори",
    "мебел", "канцеляр",
    "топлив", "ёнилғи", "бензин",
)

# Name stems of companies that take part in construction tenders without being
# contractors, by the type they imply. Precedence between types:
# consultant beats assessor, which beats laboratory; "other" comes last.
LABORATORY_STEMS: tuple[str, ...] = ("laboratoriya", "лаборатор", "laboratory", "испытат", "sinov")
ASSESSOR_STEMS: tuple[str, ...] = ("baholash", "baho", "оценк", "оценоч", "assessment", "evaluation")
CONSULTANT_STEMS: tuple[str, ...] = (
    "konsalting", "консалтинг", "consulting", "консультац", "ekspertiza", "ekspert",
    "экспертиз", "expertise", "аудит", "audit",
)
OTHER_NON_CONTRACTOR_STEMS: tuple[str, ...] = (
    "tekshirish", "nazorat", "sertifikat", "standart", "metrologiya",
    "инспекц", "сертифик", "стандарт", "метролог", "надзор", "мониторинг",
    "inspection", "certification", "monitoring",
)

# Company types left out of contractor rankings (their deals still count in
# market totals).
EXCLUDED_TYPES: tuple[str, ...] = ("consultant", "laboratory", "assessor", "other")

# Region names searched in deal text, in priority order: the 14 canonical
# Cyrillic names, then 13 Latin spellings. Order matters: the first hit wins.
REGIONS: tuple[str, ...] = (
    "Тошкент шахар", "Тошкент вилояти",
    "Самарқанд", "Бухоро", "Фарғона",
    "Андижон", "Наманган", "Қашқадарё",
    "Сурхондарё", "Жиззах", "Сирдарё",
    "Навоий", "Хоразм", "Қорақалпоғистон",
    "Toshkent", "Samarqand", "Buxoro", "Farg'ona",
    "Andijon", "Namangan", "Qashqadaryo",
    "Surxondaryo", "Jizzax", "Sirdaryo",
    "Navoiy", "Xorazm", "Qoraqalpog'iston",
)

# Variant spelling -> canonical Cyrillic region, in priority order for text
# search (Latin, registry "viloyati" form, then Russian forms).
REGION_VARIANTS: tuple[tuple[str, str], ...] = (
    ("Toshkent", "Тошкент шахар"),
    ("Toshkent shahri", "Тошкент шахар"),
    ("Toshkent viloyati", "Тошкент вилояти"),
    ("Samarqand", "Самарқанд"),
    ("Buxoro", "Бухоро"),
    ("Farg'ona", "Фарғона"),
    ("Andijon", "Андижон"),
    ("Namangan", "Наманган"),
    ("Qashqadaryo", "Қашқадарё"),
    ("Surxondaryo", "Сурхондарё"),
    ("Jizzax", "Жиззах"),
    ("Sirdaryo", "Сирдарё"),
    ("Navoiy", "Навоий"),
    ("Xorazm", "Хоразм"),
    ("Qoraqalpog'iston", "Қорақалпоғистон"),
    ("Samarqand viloyati", "Самарқанд"),
    ("Buxoro viloyati", "Бухоро"),
    ("Farg'ona viloyati", "Фарғона"),
    ("Andijon viloyati", "Андижон"),
    ("Namangan viloyati", "Наманган"),
    ("Qashqadaryo viloyati", "Қашқадарё"),
    ("Surxondaryo viloyati", "Сурхондарё"),
    ("Jizzax viloyati", "Жиззах"),
    ("Sirdaryo viloyati", "Сирдарё"),
    ("Navoiy viloyati", "Навоий"),
    ("Xorazm viloyati", "Хоразм"),
    ("Qoraqalpog'iston Respublikasi", "Қорақалпоғистон"),
    ("Ташкент", "Тошкент шахар"),
    ("Ташкентская", "Тошкент вилояти"),
    ("Самарканд", "Самарқанд"),
    ("Самаркандская", "Самарқанд"),
    ("Бухарская", "Бухоро"),
    ("Бухарский", "Бухоро"),
    ("Ферганская", "Фарғона"),
    ("Андижанская", "Андижон"),
    ("Наманганская", "Наманган"),
    ("Кашкадарьинская", "Қашқадарё"),
    ("Сурхандарьинская", "Сурхондарё"),
    ("Сурхандарынская", "Сурхондарё"),
    ("Джизакская", "Жиззах"),
    ("Сырдарьинская", "Сирдарё"),
    ("Навоийская", "Навоий"),
    ("Хорезмская", "Хоразм"),
    ("Каракалпакстан", "Қорақалпоғистон"),
    ("Нукус", "Қорақалпоғистон"),
)

# District or city -> parent region, the last fallback of text search, in
# priority order.
DISTRICTS: tuple[tuple[str, str], ...] = (
    ("Сергели", "Тошкент шахар"), ("Юнусабад", "Тошкент шахар"),
    ("Чиланзар", "Тошкент шахар"), ("Мирзо Улугбек", "Тошкент шахар"),
    ("Яккасарай", "Тошкент шахар"), ("Шайхантахур", "Тошкент шахар"),
    ("Алмазар", "Тошкент шахар"), ("Учтепа", "Тошкент шахар"),
    ("Бектемир", "Тошкент шахар"), ("Мирабад", "Тошкент шахар"),
    ("Яшнабад", "Тошкент шахар"), ("Chilonzor", "Тошкент шахар"),
    ("Sergeli", "Тошкент шахар"), ("Yunusobod", "Тошкент шахар"),
    ("Олмазор", "Тошкент шахар"),
    ("Карши", "Қашқадарё"), ("Термез", "Сурхондарё"),
    ("Нукус", "Қорақалпоғистон"), ("Nukus", "Қорақалпоғистон"),
    ("Олмалиқ", "Тошкент вилояти"), ("Ангрен", "Тошкент вилояти"),
    ("Чирчик", "Тошкент вилояти"), ("Алмалык", "Тошкент вилояти"),
    ("Olmaliq", "Тошкент вилояти"), ("Chirchiq", "Тошкент вилояти"),
    ("Angren", "Тошкент вилояти"),
)

# Lower-case spellings of the capital that mark a deal as capital-region
# (city and province alike).
CAPITAL_PATTERNS: tuple[str, ...] = ("toshkent", "тошкент", "ташкент")

# Label given to deals without a region in regional reports.
UNDEFINED_REGION = "Не определён"

# Registry agency key -> rating category code. Unknown agencies fall back to
# competitiveness.
AGENCY_CATEGORIES: tuple[tuple[str, str], ...] = (
    ("mehnat", "qualified_specialists"),
    ("soliq", "financial_performance"),
    ("inspeksiya", "quality_of_work"),
    ("tajriba", "work_experience"),
    ("texnika", "technical_base"),
    ("raqobat", "competitiveness"),
)
DEFAULT_CATEGORY = "competitiveness"

# The six rating categories with seed names (Uzbek, Russian) and display order.
RATING_CATEGORIES: tuple[tuple[str, str, str, int], ...] = (
    ("qualified_specialists", "Malakali mutaxassislar", "Квалифицированные специалисты", 1),
    ("financial_performance", "Moliyaviy ko'rsatkichlar", "Финансовые показатели", 2),
    ("quality_of_work", "Bajarilgan ishlar sifati", "Качество выполненных работ", 3),
    ("work_experience", "Ish tajribasi", "Опыт работы", 4),
    ("technical_base", "Texnik imkoniyatlar/baza", "Техническая база", 5),
    ("competitiveness", "Raqobatbardoshlik", "Конкурентоспособность", 6),
)

# Registry rating letters, best first.
RATING_LETTERS: tuple[str, ...] = ("AAA", "AA", "A", "BBB", "BB", "B", "CCC", "CC", "C", "DDD", "DD", "D")

# Middle letters whose participation in tenders is reported.
MIDDLE_LETTERS: tuple[str, ...] = ("A", "BBB", "BB", "B", "CCC", "CC")

# Legal-form tokens removed from company names as whole words, any case.
LEGAL_FORMS: tuple[str, ...] = (
    "OOO", "MCHJ", "МЧЖ", "ООО", "ОАО", "АО", "АЖ", "AJ", "QK", "QMJ",
    "ХК", "XK", "GmbH", "LLC", "ЯТТ", "YaTT", "ЧП", "XP",
)

# Indicator keys that carry a company's headcounts in rating details.
WORKERS_KEY = "mehnat_total_workers"
ENGINEERS_KEY = "mehnat_engineers"

# Deals per page in the deal feed.
DEAL_PAGE_SIZE = 20


def text_region_patterns() -> tuple[tuple[str, str], ...]:
    """Ordered (pattern, canonical region) pairs for free-text region search.

    The listed regions come first (each mapped to its canonical name), then the
    variants, then the districts; a pattern keeps the position of its first
    occurrence.
    """
    variants = dict(REGION_VARIANTS)
    out: dict[str, str] = {}
    for region in REGIONS:
        out[region] = variants.get(region, region)
    for pattern, canonical in REGION_VARIANTS + DISTRICTS:
        out[pattern] = canonical
    return tuple(out.items())

# Latin spelling of Cyrillic letters in names, in alphabetical order.
LATIN_LETTERS: tuple[tuple[str, str], ...] = (
    ("а", "a"), ("б", "b"), ("в", "v"), ("г", "g"), ("д", "d"), ("е", "e"), ("ё", "yo"), ("ж", "j"), ("з", "z"), ("и", "i"), ("й", "y"),
    ("к", "k"), ("л", "l"), ("м", "m"), ("н", "n"), ("о", "o"), ("п", "p"), ("р", "r"), ("с", "s"), ("т", "t"), ("у", "u"), ("ф", "f"),
    ("х", "x"), ("ц", "ts"), ("ч", "ch"), ("ш", "sh"), ("щ", "sh"), ("ы", "i"), ("э", "e"), ("ю", "yu"), ("я", "ya"),
    ("ў", "o"), ("қ", "q"), ("ғ", "g"), ("ҳ", "h"))
