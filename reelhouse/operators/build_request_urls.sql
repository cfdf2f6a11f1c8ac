-- Both lookup URLs per position; titles form-encoded (space as +, "-_.*" kept).
SELECT pos,
       'https://api.themoviedb.org/3/search/movie?query=' ||
           replace(replace(replace(url_encode(query_title), '%20', '+'), '~', '%7E'), '%2A', '*') AS search_url,
       'https://www.omdbapi.com/?t=' ||
           replace(replace(replace(url_encode(query_title), '%20', '+'), '~', '%7E'), '%2A', '*') AS rating_url
FROM title_requests
