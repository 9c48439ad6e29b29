-- Fetched pages that carry neither no-data message.
SELECT * FROM chart_pages
WHERE html IS NOT NULL AND NOT contains(html, 'No data available') AND NOT contains(html, '데이터를 사용할 수 없습니다')
