-- Request URL of every location.
SELECT city, state, country,
       'https://api.airfeed.invalid/v2/city?city=' || replace(url_encode(coalesce(city, '')), '%7E', '~')
       || '&state=' || replace(url_encode(coalesce(state, '')), '%7E', '~')
       || '&country=' || replace(url_encode(coalesce(country, '')), '%7E', '~') AS url
FROM locations
