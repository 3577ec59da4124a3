"""Reference SQL for the rental and availability jobs, for DuckDB over the input tables."""

from __future__ import annotations

from spindle.plans.charges_sql import money, money_first_dollar

CITY_ZONES = """
select feature_id, zcta5ce10, pop10 from zones
where (try_cast(zcta5ce10 as integer) between 61101 and 61144
       or try_cast(zcta5ce10 as integer) in (61154, 61164, 61174, 61177, 61195, 61199))
  and try_cast(zcta5ce10 as integer) <> 61110
"""

ZONE_NEIGHBORHOODS = f"""
select c.feature_id, c.zcta5ce10, c.pop10, z.neighborhood
from ({CITY_ZONES}) c left join zip_lookup z on z.zip5 = c.zcta5ce10
"""

NEIGHBORHOOD_POPULATION = f"""
select neighborhood, cast(sum(pop10) as bigint) as population, count(*) as n_zones
from ({ZONE_NEIGHBORHOODS}) group by neighborhood
"""

NEIGHBORHOOD_STATS = f"""
with l as (
  select z.neighborhood, l.accommodates, l.bedrooms, {money_first_dollar('l.price')} as price
  from listings l join zip_lookup z on z.zip5 = l.zipcode
),
s as (select neighborhood, sum(accommodates) as acc, sum(bedrooms) as bed, sum(price) as price
      from l group by neighborhood),
p as ({NEIGHBORHOOD_POPULATION})
select nl.neighborhood, nl.abbrev, cast(s.acc as bigint) as accommodates, cast(s.bed as bigint) as bedrooms,
       s.price, p.population,
       s.price / nullif(s.bed, 0) as price_per_bedroom,
       100.0 * s.bed / nullif(p.population, 0) as bedrooms_per_100,
       s.price / nullif(s.acc, 0) as price_per_guest,
       s.acc / nullif(s.bed, 0) as guests_per_bedroom
from neighborhood_labels nl
left join s on s.neighborhood = nl.neighborhood
left join p on p.neighborhood = nl.neighborhood
"""

LISTINGS_OUTSIDE_NEIGHBORHOODS = """
select zipcode, count(*) as n_rows, count(distinct id) as n_listings
from listings l
where not exists (select 1 from zip_lookup z where z.zip5 = l.zipcode)
group by zipcode
"""

NEIGHBORHOOD_CLASSES = f"""
with s as ({NEIGHBORHOOD_STATS}),
l as (
  select neighborhood, 'bedrooms' as measure, cast(bedrooms as double) as value from s
  union all select neighborhood, 'price_per_bedroom', price_per_bedroom from s
  union all select neighborhood, 'bedrooms_per_100', bedrooms_per_100 from s
),
m as (select measure, min(value) as mn, max(value) as mx from l group by measure),
e as (select *, cast(floor(log10((mx - mn) / 9.0)) as integer) as ex from m where mx > mn),
r as (select *, ((mx - mn) / 9.0) / pow(10.0, ex) as rr from e),
t as (select measure, mn, mx, ex,
             case when rr <= 1.4 then 1 when rr <= 2.8 then 2 when rr <= 7 then 5 else 10 end as mult from r),
u as (select *, mult * pow(10.0, ex) as step from t),
v as (select *, cast(floor(mn / step + 1e-9) as bigint) as first,
             greatest(cast(ceil(mx / step - 1e-9) as bigint) - cast(floor(mn / step + 1e-9) as bigint), 1) as cnt
      from u),
k as (
  select l.neighborhood, l.measure, l.value, m.mn, m.mx, v.first, v.mult, v.ex, v.step,
         least(greatest(cast(floor(l.value / v.step - v.first + 1e-9) as bigint) + 1, 1), v.cnt) as kl
  from l join m on m.measure = l.measure left join v on v.measure = l.measure
)
select neighborhood, measure, value,
  cast(case when value is null then null when mx = mn then 1 else kl end as integer) as class,
  case when value is null then null when mx = mn then value
       when ex >= 0 then cast((first + kl - 1) * mult as double) * pow(10.0, ex)
       else cast((first + kl - 1) * mult as double) / pow(10.0, -ex) end as lo,
  case when value is null then null when mx = mn then value
       when ex >= 0 then cast((first + kl) * mult as double) * pow(10.0, ex)
       else cast((first + kl) * mult as double) / pow(10.0, -ex) end as hi
from k
"""

INGEST_LISTINGS = f"""
select id, host_id, zipcode, property_type, room_type, accommodates, price, {money('price')} as price_usd,
       bedrooms, minimum_nights, number_of_reviews, review_scores_rating, name, description
from listings
"""

CALENDAR_LATEST = """
with d as (select distinct listing_id, cal_date, available, price, scraped_at from calendar),
r as (
  select *, count(*) over (partition by listing_id, cal_date) as n_versions,
         row_number() over (partition by listing_id, cal_date
                            order by scraped_at desc nulls last, coalesce(available = 't', false) desc,
                                     price desc nulls last) as rn
  from d
)
select listing_id, cal_date, available, price, scraped_at, n_versions from r where rn = 1
"""

CALENDAR_STREAM_LATEST = f"""
select listing_id, cal_date, available, price, scraped_at from ({CALENDAR_LATEST})
"""

CALENDAR_QUALITY_REPORT = """
with a as (select count(*) as n from calendar),
d as (select count(*) as n from (select distinct listing_id, cal_date, available, price, scraped_at from calendar)),
k as (select listing_id, cal_date, count(distinct (available, price, scraped_at)) as v
      from (select distinct listing_id, cal_date, available, price, scraped_at from calendar)
      group by listing_id, cal_date),
na as (select count(*) as n from (select listing_id from calendar group by listing_id
                                  having count(*) filter (where available = 't') = 0)),
un as (select count(distinct listing_id) as n from calendar c
       where not exists (select 1 from listings l where l.id = c.listing_id))
select 'rows' as "check", n from a
union all select 'repeated_rows', a.n - d.n from a, d
union all select 'keys', count(*) from k
union all select 'keys_with_versions', count(*) filter (where v >= 2) from k
union all select 'never_available', n from na
union all select 'unknown_listing', n from un
"""

AVAILABILITY_SHARE = """
select listing_id, count(*) as n_available, count(*) / 365.0 as share
from calendar where available = 't' group by listing_id
"""

AVAILABILITY_SHARE_LATEST = f"""
select listing_id, count(*) as n_days, count(*) filter (where available = 't') as n_available,
       (count(*) filter (where available = 't')) / 365.0 as share
from ({CALENDAR_LATEST}) group by listing_id
"""

_POINTS = f"""
sh as ({AVAILABILITY_SHARE}),
p as (
  select l.id as listing_id, sh.share as x, l.review_scores_rating as y0
  from listings l join zip_lookup z on z.zip5 = l.zipcode left join sh on sh.listing_id = l.id
),
v as (
  select 'raw' as variant, listing_id, x, y0 as y from p
  union all select 'transformed', listing_id, x, pow(y0 / 100.0, 8) * 100.0 from p
),
ok as (select * from v where x is not null and y is not null),
m as (select variant, count(*) as n, avg(x) as mx, avg(y) as my from ok group by variant),
c as (
  select m.variant, m.n, m.mx, m.my, sum((x - mx) * (x - mx)) as sxx, sum((x - mx) * (y - my)) as sxy,
         sum((y - my) * (y - my)) as syy
  from ok join m on m.variant = ok.variant group by m.variant, m.n, m.mx, m.my
),
fit as (
  select g.variant, coalesce(c.n, 0) as n,
         case when c.sxx <> 0 then c.my - (c.sxy / c.sxx) * c.mx end as intercept,
         case when c.sxx <> 0 then c.sxy / c.sxx end as slope,
         case when c.sxx <> 0 and c.syy <> 0 then c.sxy * c.sxy / (c.sxx * c.syy) end as r2
  from (select distinct variant from v) g left join c on c.variant = g.variant
)
"""

AVAILABILITY_REVIEW_FIT = f"with {_POINTS} select variant, n, intercept, slope, r2 from fit"

REVIEW_FIT_FITTED_VALUES = f"""
with {_POINTS}
select ok.variant, ok.listing_id, ok.x, ok.y,
       case when fit.slope is not null then fit.intercept + fit.slope * ok.x end as fitted,
       ok.y - (case when fit.slope is not null then fit.intercept + fit.slope * ok.x end) as residual
from ok left join fit on fit.variant = ok.variant
"""

ORACLES = {
    "city_zones": CITY_ZONES,
    "zone_neighborhoods": ZONE_NEIGHBORHOODS,
    "neighborhood_population": NEIGHBORHOOD_POPULATION,
    "neighborhood_stats": NEIGHBORHOOD_STATS,
    "listings_outside_neighborhoods": LISTINGS_OUTSIDE_NEIGHBORHOODS,
    "neighborhood_classes": NEIGHBORHOOD_CLASSES,
    "ingest_listings": INGEST_LISTINGS,
    "calendar_latest": CALENDAR_LATEST,
    "calendar_quality_report": CALENDAR_QUALITY_REPORT,
    "availability_share": AVAILABILITY_SHARE,
    "availability_share_latest": AVAILABILITY_SHARE_LATEST,
    "availability_review_fit": AVAILABILITY_REVIEW_FIT,
    "review_fit_fitted_values": REVIEW_FIT_FITTED_VALUES,
}
