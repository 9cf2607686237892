"""Header labels and folder names for exports."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

Labels = Mapping[str, str]

# Existing spreadsheets look up these Russian headers, so the spelling must match exactly.
RUSSIAN_LABELS: Labels = {
    "user_id": "ID_пользователя",
    "visited_at": "Дата_посещения_сайта",
    "weekday": "День_недели",
    "month": "Месяц",
    "event_name": "Наименование_событий",
    "page": "Наименование_страницы",
    "revenue": "Выручка",
    "average_revenue": "Средняя_выручка",
    "unique_views": "Количество_уникальных_просмотров",
    "unique_clicks": "Количество_уникальных_кликов",
    "unique_adds": "Количество_уникальных_добавлений",
    "unique_purchases": "Количество_уникальных_покупок",
    "view_to_click_pct": "Конверсия_кликов_к_просмотрам",
    "click_to_add_pct": "Конверсия_добавления_в_корзину_к_кликам",
    "add_to_purchase_pct": "Конверсия_покупок_к_добавлению_в_корзину",
    "view_to_purchase_pct": "Конверсия_покупок_к_просмотрам",
    "views": "Количество_просмотров",
    "clicks": "Колчество_кликов",
    "adds": "Колчество_добавлений_в_корзину",
    "purchases": "Количество_покупок",
    "funnel_by_user.click_to_add_pct": "Конверсия_добавлений_в_корзину_к_кликам",
    "year_number": "Год",
    "month_number": "Месяц",
    "week_number": "Неделя",
    "weekly_revenue": "Еженедельная_выручка",
    "cumulative_revenue": "Еженедельная_накопленная_выручка",
    "page_views": "Количество_просмотров_страницы_сайта",
}

# Output names those spreadsheets expect for the mart and the four reports.
RUSSIAN_OUTPUT_NAMES: Labels = {
    "mart": "final_aggregated",
    "funnel_total": "Конверсия по событиям",
    "funnel_by_user": "Конверсия по посетителям",
    "weekly_revenue": "Еженедельная выручка",
    "page_popularity": "Поведение пользователей",
}


def header_for(output: str, columns: Sequence[str], labels: Labels) -> list[str]:
    """Return each column's label, falling back to its name.

    An `<output>.<column>` key overrides the label for that output only.
    """
    return [labels.get(f"{output}.{name}", labels.get(name, name)) for name in columns]
