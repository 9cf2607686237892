SELECT page, count(*) AS page_views FROM shop_events WHERE event_name = 'view' GROUP BY page
