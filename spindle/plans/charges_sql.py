"""Reference SQL for the charge and hospital-map jobs, for DuckDB over the input tables."""

from __future__ import annotations


def money(column: str) -> str:
    """Money text to decimal(18,2): one leading '$' and proper thousands commas removed."""
    bare = f"trim(regexp_replace({column}, '^\\$', ''))"
    grouped = f"regexp_full_match({bare}, '[+-]?[0-9]{{1,3}}(,[0-9]{{3}})+(\\.[0-9]*)?')"
    plain = f"(case when {grouped} then replace({bare}, ',', '') else {bare} end)"
    return (
        f"(case when regexp_full_match({plain}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
        f"then cast({plain} as decimal(18,2)) end)"
    )


def money_first_dollar(column: str) -> str:
    """Money text with only its first '$' removed, as double; a comma makes it unreadable."""
    bare = f"trim(regexp_replace({column}, '\\$', ''))"
    return (
        f"(case when regexp_full_match({bare}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
        f"then cast({bare} as double) end)"
    )


def address_key(column: str) -> str:
    return f"nullif(upper(trim(regexp_replace({column}, '\\s+', ' ', 'g'))), '')"


INGEST_CHARGES = f"""
select drg_definition, provider_id, provider_name, provider_street_address, provider_city, provider_state,
       provider_zip_code, hospital_referral_region_description, total_discharges,
       {money('average_covered_charges')} as covered_charge,
       {money('average_total_payments')} as total_payment,
       {money('average_medicare_payments')} as medicare_payment
from charges
"""

_REGIONS = (
    "'KA - Harlow','WE - Pellham','WE - Marlin Bay','WE - Gallard','WE - Juniper Falls',"
    "'NO - Fennimore','NO - Ivel','NO - Larkspur','TR - Kestrel','TR - Northam',"
    "'PL - Pike Crossing','ME - Upton Vale','ME - Harlow','ME - Ashford','ME - Rivenby','SU - Dunmere'"
)
_D1 = "'612 - RENAL & LOWER TRACT INFECTION W/O MCC'"
_D2 = "'473 - MAJOR HIP & KNEE RECONSTRUCTION OF LOWER LIMB W/O MCC'"

CHARGE_HISTOGRAMS = f"""
with r as (
  select drg_definition as diagnosis, hospital_referral_region_description as region,
         {money_first_dollar('average_covered_charges')} as x,
         0.0::double as lo,
         case drg_definition when {_D1} then 50001.0 when {_D2} then 100001.0 end::double as hi
  from charges
  where drg_definition in ({_D1}, {_D2}) and hospital_referral_region_description in ({_REGIONS})
),
k as (select diagnosis, region, lo, (hi - lo) / 49.0 as w, x from r where x >= lo and x <= hi),
b as (select diagnosis, region, lo, w, cast(ceil((x - lo) / w - 0.5) as integer) as bin from k),
c as (select diagnosis, region, bin, count(*) as n from b group by diagnosis, region, bin),
f as (select distinct diagnosis, region, lo, w from b),
g as (select f.*, cast(s.bin as integer) as bin from f cross join range(0, 50) s(bin))
select g.diagnosis, g.region, g.bin, g.lo + (g.bin - 0.5) * g.w as bin_lo,
       g.lo + (g.bin - 0.5) * g.w + g.w as bin_hi, coalesce(c.n, 0) as n
from g left join c on c.diagnosis = g.diagnosis and c.region = g.region and c.bin = g.bin
"""

PROVIDER_DIMENSION = """
select provider_id, provider_name, provider_street_address, provider_city, provider_state, provider_zip_code,
       count(*) as n_rows
from charges
group by provider_id, provider_name, provider_street_address, provider_city, provider_state, provider_zip_code
"""

PROVIDER_NAME_VARIANTS = """
select provider_id, count(distinct provider_name) as n_names, list_sort(list(distinct provider_name)) as names
from charges where provider_name is not null
group by provider_id having count(distinct provider_name) >= 2
"""


def _weighted_means(where: str = "true") -> str:
    return f"""
with c as (
  select provider_id, provider_state, total_discharges as d,
         {money('average_covered_charges')} as cov, {money('average_total_payments')} as tot,
         {money('average_medicare_payments')} as med
  from charges where {where}
),
s as (
  select provider_id, min(provider_state) as state, cast(sum(d) as bigint) as total_discharges,
         cast(sum(d * cov) as double) / sum(d) as avg_covered_charge,
         cast(sum(d * med) as double) / sum(d) as avg_medicare_payment
  from c where d is not null and cov is not null and tot is not null and med is not null
  group by provider_id
)
select *, avg_covered_charge / nullif(avg_medicare_payment, 0) as markup from s
"""


PROVIDER_WEIGHTED_MEANS = _weighted_means()

CHARGES_QUALITY_REPORT = f"""
with t as (
  select count(*) as "rows",
    count(*) filter (where {money('average_covered_charges')} is null) as covered_missing,
    count(*) filter (where {money('average_total_payments')} is null) as total_missing,
    count(*) filter (where {money('average_medicare_payments')} is null) as medicare_missing
  from charges
),
d as (select count(*) as n from (select distinct * from charges)),
p as (select count(*) as n from (select drg_definition, provider_id from charges group by all having count(*) >= 2))
select 'rows' as "check", "rows" as n from t
union all select 'repeated_rows', t."rows" - d.n from t, d
union all select 'repeated_pairs', n from p
union all select 'covered_missing', covered_missing from t
union all select 'total_missing', total_missing from t
union all select 'medicare_missing', medicare_missing from t
"""

GAZETTEER_DEDUP = f"""
select {address_key('address')} as address_key, count(*) as n_rows, avg(lat) as lat, avg(lon) as lon
from gazetteer where {address_key('address')} is not null
group by {address_key('address')}
"""

_ADDRESS = "provider_street_address || ', ' || provider_city || ' ' || provider_state"

GEOCODE_PROVIDERS = f"""
with d as ({PROVIDER_DIMENSION}), g as ({GAZETTEER_DEDUP})
select d.provider_id, d.provider_name, {_ADDRESS} as address, g.lat, g.lon
from d left join g on g.address_key = {address_key(_ADDRESS)}
"""

TOP_HOSPITALS = f"""
with d as (
  select distinct provider_id, provider_name, provider_street_address, provider_city, provider_state,
         provider_zip_code
  from charges where provider_state = 'KA'
),
m as ({_weighted_means("provider_state = 'KA'")}),
j as (
  select d.*, m.total_discharges, m.avg_covered_charge, m.avg_medicare_payment, m.markup
  from d join m on m.provider_id = d.provider_id
),
r as (
  select *, row_number() over (order by total_discharges desc, provider_id, provider_name,
                               provider_street_address, provider_city, provider_zip_code) as rank
  from j
),
g as ({GAZETTEER_DEDUP})
select cast(r.rank as integer) as rank, r.provider_id, r.provider_name, r.provider_street_address, r.provider_city,
       r.provider_state, r.provider_zip_code, r.total_discharges, r.avg_covered_charge, r.avg_medicare_payment,
       {_ADDRESS} as address, g.lat, g.lon, r.markup
from r left join g on g.address_key = {address_key(_ADDRESS)}
where r.rank <= 50
"""

MAP_EXTENT = f"""
with t as ({TOP_HOSPITALS}),
b as (select min(lon) - 0.1 as min_lon, max(lon) + 0.1 as max_lon, min(lat) - 0.1 as min_lat,
             max(lat) + 0.1 as max_lat from t)
select *, max_lon - min_lon as width, max_lat - min_lat as height,
       (max_lon - min_lon) * (max_lat - min_lat) as area, 10.0 / nullif(max_lat - min_lat, 0) as height_scale
from b
"""

HOSPITAL_MAP_POINTS = f"""
with t as ({TOP_HOSPITALS}), e as ({MAP_EXTENT}),
p as (select * from t where lat is not null and lon is not null),
s as (select max(total_discharges) as max_d, max(abs(markup - 6)) as spread from p)
select p.rank, p.provider_id, p.provider_name as label, p.lon, p.lat,
       (170.0 / e.height) * p.total_discharges / s.max_d as size,
       case when p.markup is null then null when s.spread = 0 then 0.5
            else 0.5 + (p.markup - 6) / (2 * s.spread) end as score
from p, e, s
"""

HOSPITAL_MAP_LABELS = f"""
with t as ({TOP_HOSPITALS})
select rank, provider_id, provider_name as label, lon, lat, lon + 0.45 as label_lon, lat + 0.08 as label_lat,
       '$' || format('{{:,.0f}}', avg_covered_charge) as charge_text,
       cast(cast(round_even(markup * 100, 0) as bigint) as varchar) || '%' as markup_text
from t where lat is not null and lon is not null
"""

HOSPITAL_MAP_LEGEND = f"""
with t as ({TOP_HOSPITALS}),
p as (select * from t where lat is not null and lon is not null),
s as (select max(abs(markup - 6)) as spread, min(markup) as lo, max(markup) as hi from p),
b as (select unnest([3, 4, 5, 6, 7, 8, 9, 10]) as markup)
select cast(b.markup as integer) as markup, cast(b.markup * 100 as varchar) || '%' as label,
       case when s.spread is null then null when s.spread = 0 then 0.5
            else 0.5 + (b.markup - 6) / (2 * s.spread) end as score,
       coalesce(b.markup between s.lo and s.hi, false) as shown
from b, s
"""

COUNTY_OUTLINE_VERTICES = """
with r as (
  select feature_id, county_name, county_code, unnest(geometry) as ring, generate_subscripts(geometry, 1) as ring_no
  from counties
),
p as (
  select feature_id, county_name, county_code, ring_no, ring.piece as piece, ring.hole as hole,
         unnest(ring.points) as pt, generate_subscripts(ring.points, 1) as seq
  from r
)
select feature_id, cast(ring_no as integer) as ring, piece, hole, cast(seq as integer) as seq,
       pt.lon as lon, pt.lat as lat, county_name, county_code
from p where pt.lat > 33.55 or pt.lon > -118
"""

COUNTY_VIEWPORT_FEATURES = f"""
with b as (
  select feature_id, county_name,
         list_min(list_transform(flatten(list_transform(geometry, lambda r: r.points)), lambda q: q.lon)) as min_lon,
         list_max(list_transform(flatten(list_transform(geometry, lambda r: r.points)), lambda q: q.lon)) as max_lon,
         list_min(list_transform(flatten(list_transform(geometry, lambda r: r.points)), lambda q: q.lat)) as min_lat,
         list_max(list_transform(flatten(list_transform(geometry, lambda r: r.points)), lambda q: q.lat)) as max_lat
  from counties
),
e as ({MAP_EXTENT})
select b.* from b, e
where b.min_lon <= e.max_lon and b.max_lon >= e.min_lon and b.min_lat <= e.max_lat and b.max_lat >= e.min_lat
"""
